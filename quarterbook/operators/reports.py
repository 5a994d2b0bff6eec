"""Standard warehouse reports: growth, state totals, above-market operators and dashboard KPIs.

Reports aggregate the fact table per operator before joining the dimension, so large operators do
not skew the join.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterbook.core.joins import lookup_join
from quarterbook.core.ordering import top_k
from quarterbook.core.storage import checkpoint
from quarterbook.functions.formatting import (
    format_brazilian_date,
    format_brazilian_money,
)
from quarterbook.functions.money import (
    exceeds_mean,
    safe_divide,
    rounded_percentage,
    sum_where,
)
from quarterbook.functions.text import is_known_state
from quarterbook.schemas import TOTAL_TYPE


def aggregate_line_totals(fact: DataFrame, *keys: str) -> DataFrame:
    """Compute ``total`` and ``line_count`` per ``keys``, excluding lines with a null amount."""
    return (
        fact.filter(F.col("valor_despesa").isNotNull())
        .groupBy(*keys)
        .agg(
            sum_where("valor_despesa").alias("total"), F.count("*").alias("line_count")
        )
    )


def aggregate_period_totals(fact: DataFrame) -> DataFrame:
    """Aggregate line totals by tax ID and date, keeping null tax IDs but dropping null dates."""
    return aggregate_line_totals(
        fact.filter(F.col("data_referencia").isNotNull()), "cnpj", "data_referencia"
    )


def period_mean(totals_df: DataFrame) -> DataFrame:
    """Roll up period totals to the market total, line count and mean per line for each date."""
    return (
        totals_df.groupBy("data_referencia")
        .agg(
            sum_where("total").alias("market_total"),
            F.sum("line_count").alias("market_lines"),
        )
        .withColumn(
            "media_mercado", safe_divide(F.col("market_total"), F.col("market_lines"))
        )
    )


def _period_bound_columns() -> tuple[Column, Column]:
    reference_date = F.col("data_referencia")
    return F.min(reference_date).alias("first_period"), F.max(reference_date).alias(
        "last_period"
    )


def get_period_bounds(fact: DataFrame) -> DataFrame:
    """Return a single row with the earliest and latest dates in the fact table."""
    return fact.agg(*_period_bound_columns())


def join_dimension(totals_df: DataFrame, dim: DataFrame) -> DataFrame:
    """Inner join per-operator rows to the dimension, dropping unmatched tax IDs."""
    return totals_df.join(dim, "cnpj")


def exclude_unknown_region(df: DataFrame) -> DataFrame:
    """Drop the rows whose state is null or the placeholder."""
    return df.filter(is_known_state(F.col("uf")))


def join_first_and_last_periods(fact: DataFrame) -> DataFrame:
    """Return each operator's totals on the first and last dates of the whole fact table.

    Operators missing either total, or whose initial total is not positive, are dropped. The two
    dates are pushed down to the scan as literals, so the quarters between them are not read again.
    """
    bounds = (
        get_period_bounds(fact)
        .selectExpr("string(first_period)", "string(last_period)")
        .first()
    )
    first_date, last_date = (F.lit(bound).cast("date") for bound in bounds)
    reference_date = F.col("data_referencia")
    amount = F.col("valor_despesa")
    return (
        fact.filter(reference_date.isin(first_date, last_date))
        .groupBy("cnpj")
        .agg(
            F.sum(F.when(reference_date == first_date, amount))
            .cast(TOTAL_TYPE)
            .alias("valor_inicial"),
            F.sum(F.when(reference_date == last_date, amount))
            .cast(TOTAL_TYPE)
            .alias("valor_final"),
        )
        .filter("valor_inicial > 0 and valor_final is not null")
    )


def top_growth(fact: DataFrame, dim: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` operators by percentage expense growth from first to last quarter."""
    initial_total = F.col("valor_inicial")
    final_total = F.col("valor_final")
    growth_df = join_dimension(join_first_and_last_periods(fact), dim).select(
        "cnpj",
        "razao_social",
        initial_total,
        final_total,
        rounded_percentage(final_total - initial_total, initial_total).alias(
            "crescimento_pct"
        ),
    )
    return top_k(growth_df, [F.desc("crescimento_pct"), "cnpj"], k)


def region_distribution(operator_totals_df: DataFrame, dim: DataFrame) -> DataFrame:
    """Roll up operator totals to the total, line count and operator count of each known state."""
    return (
        join_dimension(operator_totals_df, exclude_unknown_region(dim))
        .groupBy("uf")
        .agg(
            sum_where("total").alias("total"),
            F.sum("line_count").alias("line_count"),
            F.count("*").alias("operator_count"),
        )
    )


def top_regions(fact: DataFrame, dim: DataFrame, k: int = 5) -> DataFrame:
    """Return the ``k`` states with the highest expenses."""
    state_totals_df = region_distribution(
        aggregate_line_totals(fact, "cnpj"), dim
    ).select(
        "uf",
        F.col("total").alias("total_despesas_estado"),
        safe_divide(F.col("total"), F.col("line_count")).alias("media_por_lancamento"),
        F.col("operator_count").alias("qtd_operadoras"),
    )
    return top_k(state_totals_df, [F.desc("total_despesas_estado"), "uf"], k)


def top_operators(
    operator_totals_df: DataFrame, dim: DataFrame, k: int = 5
) -> DataFrame:
    """Sum operator totals by company name and return the ``k`` names with the highest totals."""
    grouped_by_name = join_dimension(operator_totals_df, dim).groupBy("razao_social")
    return top_k(
        grouped_by_name.agg(sum_where("total").alias("total")),
        [F.desc("total"), "razao_social"],
        k,
    )


def compute_global_kpis(totals_df: DataFrame) -> DataFrame:
    """Roll up line totals to one row with the grand total and mean per line (0 if no lines)."""
    mean = F.coalesce(safe_divide(F.sum("total"), F.sum("line_count")), F.lit(0.0))
    return totals_df.agg(
        sum_where("total").alias("total_geral"), mean.alias("media_lancamento")
    )


def warehouse_overview(fact: DataFrame) -> DataFrame:
    """Summarize the fact table in one row: date range, line and tax ID counts, total and mean."""
    amount = F.col("valor_despesa")
    return fact.agg(
        *_period_bound_columns(),
        F.count("*").alias("line_count"),
        F.count_if(F.col("data_referencia").isNull()).alias("undated_count"),
        F.count_distinct("cnpj").alias("operator_count"),
        sum_where(amount).alias("total_geral"),
        F.zeroifnull(safe_divide(F.sum(amount), F.count(amount))).alias(
            "media_lancamento"
        ),
    )


def join_market_mean(totals_df: DataFrame, means_df: DataFrame) -> DataFrame:
    """Join each operator's period totals to ``period_mean`` and flag totals above the mean."""
    is_above_mean = exceeds_mean(
        F.col("total"), F.col("market_total"), F.col("market_lines")
    )
    operator_totals_df = totals_df.filter(F.col("cnpj").isNotNull())
    return lookup_join(
        operator_totals_df, means_df, ["data_referencia"], "inner", spread_by=["cnpj"]
    ).select(
        "cnpj",
        "data_referencia",
        F.col("total").alias("total_op"),
        "line_count",
        "media_mercado",
        is_above_mean.cast("int").alias("acima_da_media"),
    )


def market_benchmark(fact: DataFrame) -> DataFrame:
    """Compare each operator's total per date with the market mean per line, in a single scan."""
    totals_df = checkpoint(aggregate_period_totals(fact))
    return join_market_mean(totals_df, period_mean(totals_df))


def above_market(fact: DataFrame, dim: DataFrame, min_periods: int = 2) -> DataFrame:
    """Return the operators that exceeded the market mean on at least ``min_periods`` dates."""
    period_counts_df = (
        market_benchmark(fact)
        .groupBy("cnpj")
        .agg(F.sum("acima_da_media").alias("qtd_trimestres_acima"))
        .filter(F.col("qtd_trimestres_acima") >= min_periods)
    )
    return join_dimension(period_counts_df, dim).select(
        "cnpj", "razao_social", "qtd_trimestres_acima"
    )


def above_market_by_name(
    fact: DataFrame, dim: DataFrame, min_periods: int = 2, k: int = 10
) -> DataFrame:
    """Sum above-market period counts by company name and return the top ``k`` names."""
    period_counts_df = (
        above_market(fact, dim, min_periods=0)
        .groupBy("razao_social")
        .agg(F.sum("qtd_trimestres_acima").alias("qtd_trimestres_acima"))
        .filter(F.col("qtd_trimestres_acima") >= min_periods)
    )
    return top_k(period_counts_df, [F.desc("qtd_trimestres_acima"), "razao_social"], k)


def localize(
    df: DataFrame, money_columns: Mapping[str, str], date_columns: Mapping[str, str]
) -> DataFrame:
    """Add string columns in Brazilian format, given mappings of output name to source column."""
    return df.withColumns(
        {
            name: format_brazilian_date(F.col(source))
            for name, source in date_columns.items()
        }
        | {
            name: format_brazilian_money(F.col(source))
            for name, source in money_columns.items()
        }
    )


def build_localized_report(fact: DataFrame) -> DataFrame:
    """Return each operator's total and mean per date, formatted for the Brazilian locale."""
    amount = F.col("valor_despesa")
    totals_df = fact.groupBy("cnpj", "data_referencia").agg(
        F.sum(amount).alias("total"),
        F.try_divide(F.sum(amount), F.count(amount)).alias("mean"),
    )
    money_columns = {"total_text": "total", "mean_text": "mean"}
    return localize(totals_df, money_columns, {"date_text": "data_referencia"}).drop(
        "total", "mean"
    )
