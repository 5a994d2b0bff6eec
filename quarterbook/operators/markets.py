"""Expense analytics by state and category: subtotals, market leaders, quantiles and outliers."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterbook.core.joins import lookup_join
from quarterbook.core.ordering import top_k_per_group, with_median_bounds
from quarterbook.core.storage import materialize
from quarterbook.functions.money import safe_divide, sum_where
from quarterbook.operators.reports import (
    exclude_unknown_region,
    aggregate_line_totals,
    aggregate_period_totals,
    join_dimension,
)

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def region_category_cube(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Build a cube of expense totals over state, category and date.

    ``rolled_up`` is a bitmask of the rolled-up dimensions: state (4), category (2) and date (1).
    An operator has one state and one category, so after pre-aggregating it to one row per date
    plus one for all dates, the row count equals the distinct operator count.
    """
    sum_exprs = sum_where("total").alias("total"), F.sum("line_count").alias(
        "line_count"
    )
    operator_totals = (
        aggregate_line_totals(fact, "cnpj", "data_referencia")
        .groupingSets(
            [["cnpj", "data_referencia"], ["cnpj"]], "cnpj", "data_referencia"
        )
        .agg(*sum_exprs, F.grouping("data_referencia").alias("all_dates"))
    )
    date_cols = ["data_referencia", "all_dates"]
    grouping_sets = [
        [*date_cols, *dim_cols]
        for dim_cols in ([], ["uf"], ["modalidade"], ["uf", "modalidade"])
    ]
    grouping_id = (
        F.grouping("uf") * 4 + F.grouping("modalidade") * 2 + F.col("all_dates")
    )
    return (
        join_dimension(operator_totals, dim)
        .groupingSets(grouping_sets, *date_cols, "uf", "modalidade")
        .agg(
            grouping_id.alias("rolled_up"),
            *sum_exprs,
            F.count("*").alias("operator_count"),
        )
        .select(
            "rolled_up",
            "uf",
            "modalidade",
            "data_referencia",
            "total",
            "line_count",
            safe_divide(F.col("total"), F.col("line_count")).alias("mean_line"),
            "operator_count",
        )
    )


def state_market_leaders(fact: DataFrame, dim: DataFrame, k: int = 3) -> DataFrame:
    """Return the top ``k`` operators per state and date, with the market's Herfindahl index."""
    market_key = ["uf", "data_referencia"]
    positive_totals = aggregate_period_totals(fact).filter(F.col("total") > 0)
    operators = materialize(
        join_dimension(positive_totals, exclude_unknown_region(dim)).select(
            *market_key, "cnpj", "razao_social", "total"
        )
    )
    markets = operators.groupBy(*market_key).agg(
        F.sum("total").alias("market_total"),
        (F.sum(F.pow("total", 2)) / F.pow(F.sum("total"), 2)).alias("concentration"),
    )
    market_share = safe_divide(F.col("total"), F.col("market_total")).alias(
        "market_share"
    )
    return (
        top_k_per_group(operators, market_key, [F.desc("total"), "cnpj"], k)
        .join(markets, market_key)
        .select(
            *market_key,
            "rank_no",
            "cnpj",
            "razao_social",
            "total",
            market_share,
            "concentration",
        )
    )


def approx_amount_quantiles(
    fact: DataFrame, dim: DataFrame, accuracy: int = 4000
) -> DataFrame:
    """Estimate amount quantiles per state and date, with a rank error of at most 1/``accuracy``.

    Each task reduces its lines to a bounded-size sketch, and only the sketches are shuffled.
    """
    lines = fact.select("cnpj", "data_referencia", "valor_despesa").dropna()
    state_lookup = exclude_unknown_region(dim).select("cnpj", "uf")
    estimates = F.percentile_approx("valor_despesa", list(QUANTILES.values()), accuracy)
    return (
        lookup_join(lines, state_lookup, ["cnpj"], "inner", spread_by=lines.columns)
        .groupBy("uf", "data_referencia")
        .agg(
            F.count("*").alias("line_count"),
            *(estimates[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )


def find_expense_outliers(
    fact: DataFrame, factor: int = 10, min_lines: int = 5
) -> DataFrame:
    """Return lines more than ``factor`` times above or below their operator and account's median."""
    group_cols = ["cnpj", "conta_contabil"]
    amount = F.col("valor_despesa")
    lines = fact.dropna(subset=group_cols).filter(amount > 0)
    median = ((F.col("low") + F.col("high")) * F.lit(Decimal("0.5"))).cast(
        "decimal(16,3)"
    )
    return (
        with_median_bounds(lines, group_cols, "valor_despesa", "fact_id")
        .filter(F.col("row_count") >= min_lines)
        .filter((amount > median * factor) | (amount * factor < median))
        .select(
            "fact_id",
            *group_cols,
            "data_referencia",
            amount,
            median.cast("double").alias("median_amount"),
            safe_divide(amount, median).alias("ratio"),
        )
    )
