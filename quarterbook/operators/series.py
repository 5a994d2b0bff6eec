"""Quarterly time series of each operator's expenses.

The fact table is first aggregated by operator and calendar quarter, so each window partition has
at most one row per quarter, regardless of how many lines the operator has.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from quarterbook.core.joins import lookup_join
from quarterbook.core.storage import checkpoint, materialize
from quarterbook.functions.money import exceeds_mean, safe_divide, sum_where
from quarterbook.functions.periods import quarter_start_from_index, quarter_index
from quarterbook.operators.reports import aggregate_line_totals, join_dimension
from quarterbook.schemas import TOTAL_TYPE


def with_quarter(fact: DataFrame) -> DataFrame:
    """Add the ``quarter`` index, dropping lines with a null tax ID or date."""
    dated_df = fact.dropna(subset=["cnpj", "data_referencia"])
    return dated_df.withColumn("quarter", quarter_index(F.col("data_referencia")))


def aggregate_quarter_totals(fact: DataFrame) -> DataFrame:
    """Compute the ``total`` per tax ID and ``quarter`` index."""
    return aggregate_line_totals(with_quarter(fact), "cnpj", "quarter").drop(
        "line_count"
    )


def _operator_quarter_window() -> WindowSpec:
    return Window.partitionBy("cnpj").orderBy("quarter")


def quarterly_growth(fact: DataFrame) -> DataFrame:
    """Return quarterly totals with quarter-over-quarter and year-over-year growth.

    Missing quarters are not filled, so growth is null when the comparison quarter is absent.
    """

    def rolling_total(start_offset: int, end_offset: int) -> Column:
        return (
            F.sum("total")
            .over(_operator_quarter_window().rangeBetween(start_offset, end_offset))
            .cast(TOTAL_TYPE)
        )

    def growth_pct(lag_quarters: int) -> Column:
        previous_total = rolling_total(-lag_quarters, -lag_quarters)
        return safe_divide((F.col("total") - previous_total) * 100, previous_total)

    return aggregate_quarter_totals(fact).select(
        "cnpj",
        quarter_start_from_index(F.col("quarter")).alias("quarter_start"),
        "total",
        growth_pct(1).alias("quarter_pct"),
        growth_pct(4).alias("year_pct"),
        rolling_total(-3, 0).alias("trailing_total"),
    )


def _slope() -> Column:
    """Return an aggregate expression for the least-squares slope of total on quarter.

    The sums are exact decimals, so a constant series gives exactly 0. The casts keep the products
    within 38 digits of precision.
    """
    count = F.count("*").cast("decimal(6,0)")
    quarter = F.col("quarter").cast("decimal(8,0)")
    quarter_sum = F.sum(quarter).cast("decimal(11,0)")
    product_sum = F.sum(quarter * F.col("total")).cast("decimal(30,2)")
    return safe_divide(
        count * product_sum - quarter_sum * sum_where("total"),
        count * F.sum(quarter * quarter) - quarter_sum * quarter_sum,
    )


def quarterly_volatility(fact: DataFrame) -> DataFrame:
    """Compute volatility statistics over each operator's quarterly totals.

    Returns the mean, sample standard deviation, coefficient of variation and linear trend.
    """
    mean = safe_divide(F.sum("total"), F.count("*"))
    stddev = F.coalesce(F.stddev_samp("total"), F.lit(0.0))
    return (
        aggregate_quarter_totals(fact)
        .groupBy("cnpj")
        .agg(
            F.count("*").alias("quarter_count"),
            mean.alias("mean_total"),
            stddev.alias("deviation"),
            safe_divide(stddev, mean).alias("variation"),
            _slope().alias("trend"),
        )
    )


def above_peer_streaks(
    fact: DataFrame, dim: DataFrame, min_quarters: int = 2
) -> DataFrame:
    """Find runs of consecutive quarters in which an operator spent more than its category mean."""
    # A struct join key is null-safe, so operators with a null category form one peer group.
    totals_df = materialize(
        join_dimension(aggregate_quarter_totals(fact), dim).select(
            "cnpj", "modalidade", "quarter", "total"
        )
    ).withColumn("peers", F.struct("modalidade", "quarter"))
    peer_totals_df = (
        totals_df.groupBy("modalidade", "quarter")
        .agg(sum_where("total").alias("peer_total"), F.count("*").alias("peer_count"))
        .select(
            F.struct("modalidade", "quarter").alias("peers"), "peer_total", "peer_count"
        )
    )
    return (
        lookup_join(totals_df, peer_totals_df, ["peers"], "inner", spread_by=["cnpj"])
        .filter(exceeds_mean(F.col("total"), F.col("peer_total"), F.col("peer_count")))
        .withColumn(
            "streak", F.col("quarter") - F.row_number().over(_operator_quarter_window())
        )
        .groupBy("cnpj", "modalidade", "streak")
        .agg(
            quarter_start_from_index(F.min("quarter")).alias("first_quarter"),
            quarter_start_from_index(F.max("quarter")).alias("last_quarter"),
            F.count("*").alias("quarter_count"),
            sum_where("total").alias("total"),
        )
        .filter(F.col("quarter_count") >= min_quarters)
        .select(
            "cnpj",
            "first_quarter",
            "last_quarter",
            "modalidade",
            "quarter_count",
            "total",
        )
    )


def filing_gaps(fact: DataFrame) -> DataFrame:
    """Find runs of missing quarters, from an operator's first quarter to the warehouse's latest."""
    reported_df = checkpoint(with_quarter(fact).select("cnpj", "quarter").distinct())
    max_quarter = reported_df.agg(F.max("quarter")).scalar()
    gap_start = F.col("quarter") + 1
    gap_end = F.coalesce(F.col("next_report") - 1, max_quarter)
    return (
        reported_df.withColumn(
            "next_report", F.lead("quarter").over(_operator_quarter_window())
        )
        .filter(gap_start <= gap_end)
        .select(
            "cnpj",
            quarter_start_from_index(gap_start).alias("first_missing"),
            quarter_start_from_index(gap_end).alias("last_missing"),
            (gap_end - gap_start + 1).alias("quarter_count"),
            F.col("next_report").isNotNull().alias("has_resumed"),
        )
    )


def growth_bridge(fact: DataFrame) -> DataFrame:
    """Break down each quarter's change in market total into entries, exits, growth and decline.

    Each operator total is emitted twice, as the current value of its quarter and the previous value
    of the next, so a single aggregation aligns the two.
    """
    totals_df = checkpoint(aggregate_quarter_totals(fact))
    current_total = F.col("now")
    previous_total = F.col("before")
    return (
        totals_df.selectExpr(
            "cnpj",
            "stack(2, quarter, total, null, quarter + 1, null, total) as (quarter, now, before)",
        )
        .filter(F.col("quarter") <= totals_df.agg(F.max("quarter")).scalar())
        .groupBy("cnpj", "quarter")
        .agg(F.sum(current_total).alias("now"), F.sum(previous_total).alias("before"))
        .groupBy(quarter_start_from_index(F.col("quarter")).alias("quarter_start"))
        .agg(
            sum_where(previous_total).alias("previous_total"),
            sum_where(current_total, previous_total.isNull()).alias("entered"),
            sum_where(
                current_total - previous_total, current_total > previous_total
            ).alias("grew"),
            sum_where(
                current_total - previous_total, current_total < previous_total
            ).alias("shrank"),
            sum_where(-previous_total, current_total.isNull()).alias("departed"),
            sum_where(current_total).alias("total"),
        )
    )
