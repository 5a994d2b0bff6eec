"""Basic ledger transformations: filter expenses, parse amounts and derive reporting periods."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from quarterbook.core.columns import filter_no_pushdown
from quarterbook.functions import periods
from quarterbook.functions.money import (
    parse_brazilian_decimal,
    parse_decimal,
    sum_where,
    zero_money,
)
from quarterbook.schemas import MONEY_TYPE

# Prefix of the expense class in the chart of accounts.
EXPENSE_ACCOUNT_PREFIX = "4"


def is_expense(prefix: str = EXPENSE_ACCOUNT_PREFIX) -> Column:
    return F.col("cd_conta_contabil").startswith(prefix)


def is_unparseable() -> Column:
    """Return whether ``parse_amounts`` failed to parse a line's amount."""
    return F.col("outcome") == "unparseable"


def filter_account_prefix(
    lines: DataFrame, prefix: str = EXPENSE_ACCOUNT_PREFIX
) -> DataFrame:
    """Keep lines whose account starts with ``prefix``, or all lines if there is no account column."""
    return (
        lines.filter(is_expense(prefix))
        if "cd_conta_contabil" in lines.columns
        else lines
    )


def _is_string_column(df: DataFrame, column: str) -> bool:
    return isinstance(df.schema[column].dataType, StringType)


def parse_amounts(lines: DataFrame, column: str = "vl_saldo_final") -> DataFrame:
    """Parse a Brazilian-format money column into ``amount``, with the parse status in ``outcome``.

    A ``missing`` amount stays null and an ``unparseable`` one becomes 0. A column that is already
    numeric is only cast to the money type.
    """
    raw = F.col(column)
    parsed = (
        parse_brazilian_decimal(raw)
        if _is_string_column(lines, column)
        else raw.try_cast(MONEY_TYPE)
    )
    amount = F.col("amount")
    return lines.withColumn("amount", parsed).withColumns(
        {
            "amount": F.when(raw.isNotNull(), F.coalesce(amount, zero_money())),
            "outcome": F.when(raw.isNull(), "missing")
            .when(amount.isNull(), "unparseable")
            .otherwise("parsed"),
        }
    )


def coerce_amounts(lines: DataFrame, column: str = "ValorDespesas") -> DataFrame:
    """Cast a column of decimal-point amounts to the money type. Nulls and invalid values become 0."""
    raw = F.col(column)
    parsed = (
        parse_decimal(raw)
        if _is_string_column(lines, column)
        else raw.try_cast(MONEY_TYPE)
    )
    return lines.withColumn(column, F.coalesce(parsed, zero_money()))


def drop_zero_amounts(lines: DataFrame, column: str = "amount") -> DataFrame:
    """Drop zero amounts. Reversals and nulls are kept so that validation can quarantine them."""
    return filter_no_pushdown(lines, ~F.col(column).eqNullSafe(0))


def source_periods(lines: DataFrame, column: str = "arquivo_origem") -> DataFrame:
    """Derive ``ano``, ``trimestre`` and ``quarter_start`` from each line's source file name."""
    file_name = F.col(column)
    with_period = lines.withColumns(
        {
            "ano": periods.extract_source_year(file_name),
            "trimestre": periods.extract_source_quarter(file_name),
        }
    )
    start_date = periods.quarter_start(F.col("ano"), F.col("trimestre"))
    return with_period.withColumn("quarter_start", start_date)


def has_registration_and_period() -> Column:
    """Return whether a row has a registration and a valid ``source_periods`` year and quarter."""
    return F.col("reg_ans").isNotNull() & (F.col("ano") > 0) & (F.col("trimestre") > 0)


def filter_attributable_lines(lines: DataFrame) -> DataFrame:
    """Keep lines that have a registration, year and quarter, adding their period and amount."""
    return parse_amounts(
        filter_no_pushdown(source_periods(lines), has_registration_and_period())
    )


def count_lines_per_source(lines: DataFrame) -> DataFrame:
    """Return the period and line count for each source file name."""
    counts = lines.groupBy("arquivo_origem").agg(F.count("*").alias("line_count"))
    return source_periods(counts).select(
        "arquivo_origem", "ano", "trimestre", "quarter_start", "line_count"
    )


def summarize_daily_intake(lines: DataFrame, months_allowed: int = 6) -> DataFrame:
    """Count total, late and unparseable lines and sum expenses per received date.

    A line is late if it arrives ``months_allowed`` months or more after the start of its quarter.
    """
    received_date = F.col("received_at").cast("date")
    return (
        source_periods(parse_amounts(lines))
        .groupBy(received_date.alias("received_on"))
        .agg(
            F.count("*").alias("line_count"),
            F.count_if(
                received_date >= F.add_months("quarter_start", months_allowed)
            ).alias("late_count"),
            F.count_if(is_unparseable()).alias("unparseable_count"),
            sum_where("amount", is_expense()).alias("expense_total"),
        )
    )
