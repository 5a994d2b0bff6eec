"""Data quality and reconciliation jobs."""

from pyspark.sql import DataFrame, SparkSession

from quarterbook.operators import audits, reconciliation
from quarterbook.plans.outputs import resolve_output_folder
from quarterbook.sources.registry_files import read_registry
from quarterbook.sources.tables import read_table, table_path, write_table
from quarterbook.sources.warehouse import read_fact, read_star


def _read_ledger_and_registry(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "ledger_lines"), read_registry(spark, data_dir)


def stage_counts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each stage's input, added, dropped and rejected row counts to ``stage_counts``.

    Covers the account filter, registry lookup, cleaning, validation and summary stages. Also counts
    rows with an unparseable amount or a missing year or quarter, which those stages silently pass
    through or drop.
    """
    counts_df = reconciliation.stage_counts(*_read_ledger_and_registry(spark, data_dir))
    output_dir = resolve_output_folder(spark, out_dir, "stage_counts")
    return write_table(counts_df, table_path(output_dir, "stage_counts")).rows


def amount_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile raw ledger totals with valid expense totals per quarter.

    On each row, the ledger total plus the join fan-out from duplicate registry entries equals the
    valid total plus the totals rejected for their tax id, amount or name, to the cent.
    """
    return reconciliation.amount_reconciliation(
        *_read_ledger_and_registry(spark, data_dir)
    )


def registry_match_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the registration numbers that match zero or multiple registry entries.

    Unmatched lines are quarantined, and lines with multiple matches are counted once per match.
    Each row has the affected line count and amount and, if the number was only reformatted by an
    export, the likely intended registration number.
    """
    return audits.registry_match_audit(*_read_ledger_and_registry(spark, data_dir))


def ledger_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each archive's text columns to detect empty, padded or oversized values.

    Returns one row per archive and column, with exact counts of null, padded and distinct values
    and the minimum and maximum length. An archive whose profile differs from adjacent archives
    should be reviewed before loading.
    """
    return audits.ledger_profile(read_table(spark, data_dir, "ledger_lines"))


def repeated_ledger_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate lines within each file and the expense total that they add.

    No stage deduplicates these lines, because duplicates can be legitimate. Each row identifies the
    first occurrence and the number of additional copies.
    """
    return audits.find_duplicate_lines(read_table(spark, data_dir, "ledger_lines"))


def period_date_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the quarter in each file name matches the dates in that file.

    All stages derive the period from the file name, so a misnamed file assigns amounts to the wrong
    quarter. ``likely_quarter`` is the most frequent quarter among the file's parseable dates.
    """
    return audits.period_date_mismatches(read_table(spark, data_dir, "ledger_lines"))


def star_integrity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """List violations of the warehouse's key, length and value constraints; storage enforces none.

    A fact row requires a known operator, a quarter start date and a positive amount. An operator
    requires a valid tax id, at least one fact row and values within their declared lengths. Each
    result row has the rule name and the key of the violating row.
    """
    return audits.star_integrity_check(*read_star(spark, data_dir, needs=["fact_id"]))


def first_digit_screen(
    spark: SparkSession, data_dir: str, min_lines: int = 50
) -> DataFrame:
    """Test the first-digit distribution of each operator's amounts against Benford's law.

    Estimated, capped or fabricated amounts deviate from it even when no single line is an outlier.
    Returns one row per operator, with scores if it has at least ``min_lines`` positive lines.
    ``excess_digit`` is the most overrepresented first digit and shows which amounts to review
    first. A flagged result warrants review but is not proof of an irregularity.
    """
    return audits.first_digit_screen(read_fact(spark, data_dir), min_lines)
