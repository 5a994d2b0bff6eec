"""Jobs on the raw ledger: parsing, export and account analysis."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterbook.operators import accounts, ingest, ledger, restatements
from quarterbook.plans.outputs import resolve_output_folder
from quarterbook.sources.stage_files import scan_stage, write_compressed
from quarterbook.sources.tables import read_exports, read_table, table_path, write_table

HANDOFF_COLUMNS = (
    "line_id",
    "reg_ans",
    "cd_conta_contabil",
    "descricao",
    "vl_saldo_final",
    "arquivo_origem",
)


def _read_ledger_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ledger_lines")


def normalize_ledger(
    spark: SparkSession, data_dir: str, exports_path: str | None = None
) -> DataFrame:
    """Normalize a ledger table into the expense lines that consolidation expects.

    This is the ingestion path for data that does not arrive in archives: ``ledger_lines``, or the
    Parquet files at ``exports_path`` with any supported column aliases. Non-expense accounts are
    dropped, amounts are parsed, and missing columns are filled with null.
    """
    raw_df = (
        read_exports(spark, exports_path)
        if exports_path
        else _read_ledger_lines(spark, data_dir)
    )
    return ingest.normalize_ledger(raw_df)


def parse_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse Brazilian-format closing balances into exact decimals and flag unparseable values.

    ``outcome`` is ``parsed``, ``missing`` (null input) or ``unparseable`` (amount set to 0). Every
    dot is treated as a thousands separator, so ``1000.50`` parses as 100,050.
    """
    return ledger.parse_amounts(_read_ledger_lines(spark, data_dir)).select(
        "line_id", "amount", "outcome"
    )


def source_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the reporting period from each source file name and count the lines per file name.

    A year or quarter missing from the name is set to 0. Lines without a quarter default to January;
    lines without a year have a null date and are excluded from quarterly reports.
    """
    return ledger.count_lines_per_source(_read_ledger_lines(spark, data_dir))


def stage_file_round_trip(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: str = "2025-01-01",
) -> DataFrame:
    """Write the ledger as compressed CSV and read it back as the next stage would.

    Lines received before ``cutoff`` overwrite ``ledger.csv.gz``; the rest are appended.
    """
    ledger_df = _read_ledger_lines(spark, data_dir)
    path = f"{resolve_output_folder(spark, out_dir, 'stage_file_round_trip')}/ledger.csv.gz"
    is_before_cutoff = (
        F.col("received_at") < F.lit(cutoff).cast("timestamp_ntz")
    ).eqNullSafe(True)
    write_compressed(ledger_df.filter(is_before_cutoff).select(*HANDOFF_COLUMNS), path)
    write_compressed(
        ledger_df.filter(~is_before_cutoff).select(*HANDOFF_COLUMNS),
        path,
        mode="append",
    )
    return scan_stage(spark, path, ledger_df.select(*HANDOFF_COLUMNS).schema)


def apply_restatements(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Supersede each operator's earlier filings for a quarter with its latest one.

    This avoids double-counting corrected or resubmitted filings. The latest filing is the archive
    of the most recently received line. Returns one row per registration number and quarter.

    All lines are written to ``restated_ledger``, partitioned by ``standing``: ``current`` is the
    ledger to use, while ``superseded`` and ``unplaced`` are retained for audit.
    """
    ledger_df = _read_ledger_lines(spark, data_dir)
    folder = resolve_output_folder(spark, out_dir, "apply_restatements")
    filings_result = write_table(
        restatements.get_latest_filings(ledger_df), table_path(folder, "latest_filings")
    )
    restated_df = restatements.with_filing_status(ledger_df, filings_result.rows)
    write_table(
        restated_df, table_path(folder, "restated_ledger"), partition_by=["standing"]
    )
    return filings_result.rows


def balance_continuity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each account's opening balance matches the previous quarter's closing balance.

    A mismatch suggests a correction that was never filed for the earlier quarter. Returns one row
    per registration number and quarter, with the counts of compared and mismatched accounts, the
    sum of absolute differences, and the account with the largest difference. Balances are not
    compared across years.
    """
    return restatements.balance_continuity(_read_ledger_lines(spark, data_dir))


def net_of_reversals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each operator's quarterly expenses, gross and net of reversals.

    Validation rejects negative lines, so all reports overstate the expenses of an operator with a
    high ``reversal_share``. Returns one row per registration number and period.
    """
    return accounts.net_of_reversals(_read_ledger_lines(spark, data_dir))


def account_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up quarterly expenses by account hierarchy without double-counting parent accounts.

    Returns a row for each one-, two- and three-digit account code prefix. ``leaf_total`` sums only
    accounts with no children in their filing; ``plain_total`` sums all accounts, as the other
    stages do.
    """
    return accounts.account_rollup(_read_ledger_lines(spark, data_dir))


def expense_to_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each operator's quarterly expense-to-revenue ratio, a size-independent measure.

    Only leaf accounts in the latest filing of each quarter are included. An ``expense_ratio`` above
    1 means that expenses exceed revenue; it is null unless revenue is positive.
    """
    return accounts.expense_to_revenue(_read_ledger_lines(spark, data_dir))


def parent_account_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find parent accounts whose balance does not equal the sum of their children.

    An account's parent is the longest proper prefix of its code in the same filing. Each row has
    the parent's ``reported`` balance and the total and count of its children.
    """
    return accounts.parent_account_check(_read_ledger_lines(spark, data_dir))


def approx_active_operators(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write ``operator_sketches`` and estimate distinct operators per expense group and period."""
    sketches_df = accounts.build_operator_sketches(_read_ledger_lines(spark, data_dir))
    folder = resolve_output_folder(spark, out_dir, "approx_active_operators")
    write_result = write_table(sketches_df, table_path(folder, "operator_sketches"))
    return accounts.estimate_active_operators(write_result.rows)
