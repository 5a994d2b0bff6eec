"""Corrected and resent filings: an operator's latest filing for a quarter supersedes the others."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarterbook.core.columns import filter_no_pushdown
from quarterbook.core.joins import lookup_join
from quarterbook.core.sizing import estimate_in_memory_tasks
from quarterbook.functions.money import parse_brazilian_decimal, sum_where
from quarterbook.operators.ledger import (
    is_expense,
    has_registration_and_period,
    parse_amounts,
    filter_attributable_lines,
    source_periods,
)

CURRENT = "current"
SUPERSEDED = "superseded"
UNPLACED = "unplaced"

QUARTER_KEY = ("reg_ans", "ano", "trimestre")
ACCOUNT_KEY = (*QUARTER_KEY, "cd_conta_contabil")


def get_latest_filing_archives(ledger_df: DataFrame) -> DataFrame:
    """Return only the archives that ``get_latest_filings`` selects, without reading amounts."""
    batches_df = ledger_df.groupBy(
        "reg_ans", "archive_name", "arquivo_origem", "received_at"
    ).agg(F.max("line_id").alias("line_id"))
    latest_archive = F.max_by("archive_name", F.struct("received_at", "line_id")).alias(
        "archive_name"
    )
    return (
        filter_no_pushdown(source_periods(batches_df), has_registration_and_period())
        .groupBy(*QUARTER_KEY)
        .agg(latest_archive)
    )


def get_latest_filings(ledger_df: DataFrame) -> DataFrame:
    """Return the latest archive per registration and quarter, with line counts and expense total.

    The latest archive is the one containing the last received line. Lines received together are
    pre-aggregated, so period parsing and sorting run only on the aggregated rows.
    """
    batches_df = (
        parse_amounts(ledger_df)
        .groupBy("reg_ans", "archive_name", "arquivo_origem", "received_at")
        .agg(
            F.max("line_id").alias("line_id"),
            F.count("*").alias("line_count"),
            sum_where("amount", is_expense()).alias("expense_total"),
        )
    )
    filings_df = (
        filter_no_pushdown(source_periods(batches_df), has_registration_and_period())
        .groupBy(*QUARTER_KEY, "archive_name")
        .agg(
            F.max(F.struct("received_at", "line_id")).alias("last_line"),
            F.sum("line_count").alias("kept_count"),
            sum_where("expense_total").alias("expense_total"),
        )
    )
    latest_filing = F.max(
        F.struct("last_line", "archive_name", "kept_count", "expense_total")
    )
    return (
        filings_df.groupBy(*QUARTER_KEY)
        .agg(latest_filing.alias("latest"), F.sum("kept_count").alias("line_count"))
        .select(
            *QUARTER_KEY,
            "latest.archive_name",
            "latest.kept_count",
            F.expr("line_count - latest.kept_count").alias("superseded_count"),
            "latest.expense_total",
        )
    )


def with_filing_status(ledger_df: DataFrame, filings_df: DataFrame) -> DataFrame:
    """Add each line's ``standing``: current, superseded, or unplaced (no registration or period).

    Most quarters are filed once, so lines are joined only to restated quarters. ``filings_df`` also
    supplies the row counts that identify skewed keys. It does not count unplaced lines, so their
    join key is salted with the line ID.
    """
    filings_df = filings_df.withColumn("stray", F.lit(0).cast("long"))
    join_keys = [*QUARTER_KEY, "stray"]
    key_counts_df = filings_df.select(
        *join_keys, F.expr("kept_count + superseded_count").alias("count")
    )
    restated_df = filings_df.filter(F.col("superseded_count") > 0)
    latest_archives_df = restated_df.select(
        *join_keys, F.col("archive_name").alias("winner")
    )
    status = (
        F.when(~has_registration_and_period(), UNPLACED)
        .when(F.col("winner") != F.col("archive_name"), SUPERSEDED)
        .otherwise(CURRENT)
    )
    salt = F.when(has_registration_and_period(), 0).otherwise(F.col("line_id"))
    lines_df = source_periods(ledger_df).withColumn("stray", salt)
    num_tasks = estimate_in_memory_tasks(ledger_df)
    joined_df = lookup_join(
        lines_df,
        latest_archives_df,
        join_keys,
        spread_by=["line_id"],
        counts=key_counts_df,
        tasks=num_tasks,
    )
    return joined_df.select(*ledger_df.columns, status.alias("standing"))


def get_latest_balances(ledger_df: DataFrame) -> DataFrame:
    """Return the last received line for each registration, quarter and expense account."""
    latest_line = F.max(F.struct("received_at", "line_id", "amount"))
    return (
        filter_attributable_lines(ledger_df.filter(is_expense()))
        .groupBy(*ACCOUNT_KEY)
        .agg(latest_line.alias("latest"), F.count("*").alias("version_count"))
        .select(*ACCOUNT_KEY, "latest.line_id", "latest.amount", "version_count")
    )


def balance_continuity(ledger_df: DataFrame) -> DataFrame:
    """Compare opening balances with the previous closing balances, per registration and quarter.

    Lines are deduplicated to the last one received per account and quarter, so each window
    partition holds only one account's quarters within a single year.
    """
    account_year_window = Window.partitionBy(
        "reg_ans", "cd_conta_contabil", "ano"
    ).orderBy("trimestre")
    latest_line = F.max(
        F.struct("received_at", "line_id", "vl_saldo_inicial", "vl_saldo_final")
    )
    lines_df = source_periods(ledger_df.filter(F.col("cd_conta_contabil").isNotNull()))
    opening_balance, closing_balance = (
        parse_brazilian_decimal(F.col("latest")[name])
        for name in ("vl_saldo_inicial", "vl_saldo_final")
    )
    previous_closing_balance = F.max(closing_balance).over(
        account_year_window.rangeBetween(-1, -1)
    )
    gap = F.col("gap")
    gap_sort_key = F.when(gap > 0, F.struct(-gap, "cd_conta_contabil"))
    return (
        filter_no_pushdown(lines_df, has_registration_and_period())
        .groupBy(*ACCOUNT_KEY)
        .agg(latest_line.alias("latest"))
        .select(
            *ACCOUNT_KEY,
            opening_balance.alias("opened_at"),
            previous_closing_balance.alias("closed_at"),
        )
        .withColumn("gap", F.abs(F.col("opened_at") - F.col("closed_at")))
        .groupBy(*QUARTER_KEY)
        .agg(
            F.count(gap).alias("compared_count"),
            F.count_if(gap > 0).alias("break_count"),
            sum_where(gap).alias("gap_total"),
            F.min(gap_sort_key)["cd_conta_contabil"].alias("worst_account"),
        )
        .filter(F.col("compared_count") > 0)
    )
