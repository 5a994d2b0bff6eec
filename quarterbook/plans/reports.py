"""Reporting jobs that read the warehouse fact and dimension tables."""

from pyspark.sql import DataFrame, SparkSession

from quarterbook.core.storage import checkpoint
from quarterbook.operators import dashboard, markets, reports, series
from quarterbook.plans.outputs import resolve_output_folder
from quarterbook.sources.stage_files import write_csv, write_json
from quarterbook.sources.warehouse import read_fact, read_star


def warehouse_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a one-row load check: date range, line and operator counts, total and mean.

    The first and last dates are the ones that ``top_growth`` compares.
    """
    return reports.warehouse_overview(read_fact(spark, data_dir))


def top_growth(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Return the top ``k`` operators by expense growth from the warehouse's first to last quarter.

    All operators are compared on the same two quarters. Those missing either quarter (see
    ``filing_gaps``) or without a positive starting total are excluded. Growth is a percentage,
    and ties are broken by tax id.
    """
    return reports.top_growth(*read_star(spark, data_dir), k)


def top_regions(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Return the top ``k`` states by total expenses, with mean line amount and operator count.

    Operators with an unknown state and lines with no matching dimension row are excluded.
    """
    return reports.top_regions(*read_star(spark, data_dir), k)


def top_operators(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Return the top ``k`` company names by expenses, with their exact totals."""
    fact, dim = read_star(spark, data_dir)
    return reports.top_operators(reports.aggregate_line_totals(fact, "cnpj"), dim, k)


def region_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact total, line count and operator count per known state, largest total first."""
    fact, dim = read_star(spark, data_dir)
    state_totals = reports.region_distribution(
        reports.aggregate_line_totals(fact, "cnpj"), dim
    )
    return state_totals.orderBy(["total", "uf"], ascending=[False, True])


def period_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the market-wide total and mean line amount for each quarter."""
    return reports.period_mean(
        reports.aggregate_period_totals(read_fact(spark, data_dir))
    )


def market_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each operator's quarterly total with the market mean and flag totals above it.

    ``above_market`` aggregates these rows. The benchmark is the mean of all individual line
    amounts for the date, not the mean of operator totals.
    """
    return reports.market_benchmark(read_fact(spark, data_dir))


def above_market(spark: SparkSession, data_dir: str, min_periods: int = 2) -> DataFrame:
    """Return the operators above the market mean in at least ``min_periods`` quarters.

    A quarter counts if the operator's total exceeds the market's mean line amount. The quarters
    do not have to be consecutive.
    """
    return reports.above_market(*read_star(spark, data_dir), min_periods)


def above_market_by_name(
    spark: SparkSession, data_dir: str, min_periods: int = 2, k: int = 10
) -> DataFrame:
    """Return the top ``k`` company names by number of quarters above the market mean.

    Operators are evaluated individually as in ``above_market`` and then grouped by name, so the
    count for a shared name can exceed the number of quarters in the warehouse.
    """
    return reports.above_market_by_name(*read_star(spark, data_dir), min_periods, k)


def dashboard_statistics(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the dashboard's figures as one record to ``statistics.json``, and show them as rows.

    The sections are the grand total, the mean line, the five largest company names and the total of
    each known state.
    """
    stats = dashboard.compute_statistics(*read_star(spark, data_dir))
    path = f"{resolve_output_folder(spark, out_dir, 'dashboard_statistics')}/statistics.json"
    write_json(stats, path)
    return dashboard.flatten_statistics(spark.read.schema(stats.schema).json(path))


def localized_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each operator's quarterly total and mean to ``report.csv`` in Brazilian formats.

    Amounts are formatted as ``1.234,50``, with a third decimal place only when a mean needs it.
    Dates are formatted as ``01/04/2025``.
    """
    report = checkpoint(reports.build_localized_report(read_fact(spark, data_dir)))
    write_csv(
        report,
        f"{resolve_output_folder(spark, out_dir, 'localized_report')}/report.csv",
    )
    return report


def quarterly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each operator's quarterly totals with quarter-over-quarter and year-over-year growth.

    Growth is a percentage, and is null if the baseline quarter is missing or its total is not
    positive. ``trailing_total`` covers the last four calendar quarters.
    """
    return series.quarterly_growth(read_fact(spark, data_dir))


def quarterly_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean, volatility and trend of each operator's quarterly totals.

    The summary's standard deviation is computed over individual lines and says little about change
    over time. Here ``trend`` is the least-squares slope per calendar quarter, and quarters without
    lines are excluded.
    """
    return series.quarterly_volatility(read_fact(spark, data_dir))


def above_peer_streaks(
    spark: SparkSession, data_dir: str, min_quarters: int = 2
) -> DataFrame:
    """Return streaks of quarters in which an operator spent more than its category average.

    Nearly any operator with many lines exceeds the mean line amount, so this report compares
    operator totals instead. A streak needs at least ``min_quarters`` consecutive quarters.
    """
    return series.above_peer_streaks(*read_star(spark, data_dir), min_quarters)


def filing_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ranges of consecutive quarters in which an operator has no filings.

    Filings are expected from the operator's first quarter through the warehouse's last quarter.
    ``has_resumed`` indicates whether the operator filed again after the gap.
    """
    return series.filing_gaps(read_fact(spark, data_dir))


def growth_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each quarter's expense change by operators that entered, grew, shrank or left.

    In each row, ``previous_total`` and the four components sum to ``total``.
    """
    return series.growth_bridge(read_fact(spark, data_dir))


def region_category_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate expenses by state, category and quarter, with all subtotals for drill-down.

    Rolled-up columns are null. The ``rolled_up`` bitmask distinguishes them from nulls in the
    data: 4 for state, 2 for category and 1 for date.
    """
    return markets.region_category_cube(*read_star(spark, data_dir))


def state_market_leaders(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Return the top ``k`` operators per state and quarter, with market share and concentration.

    ``concentration`` is the Herfindahl index over all operators in that market, ranging from near
    0 for many small operators to 1 for a monopoly.
    """
    return markets.state_market_leaders(*read_star(spark, data_dir), k)


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate median and upper quantiles of line amounts per state and quarter.

    A few very large lines dominate the mean, so quantiles are a more robust benchmark. Each is an
    observed amount, with a relative rank error of at most 0.001.
    """
    return markets.approx_amount_quantiles(*read_star(spark, data_dir))


def expense_outliers(spark: SparkSession, data_dir: str, factor: int = 10) -> DataFrame:
    """Return lines whose amount is an outlier for their operator and account.

    A misparsed decimal separator inflates an amount by a factor of 100. A line is an outlier if it
    is more than ``factor`` times above or below its group's exact median. Only positive amounts
    are considered, and a group needs at least five of them.
    """
    fact = read_fact(spark, data_dir, needs=["fact_id", "conta_contabil"])
    return markets.find_expense_outliers(fact, factor)
