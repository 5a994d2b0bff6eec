"""Jobs on raw landing-zone files: archives and registry downloads."""

from pyspark.sql import DataFrame, SparkSession

from quarterbook.core import storage
from quarterbook.operators import ingest
from quarterbook.plans.outputs import resolve_output_folder, write_stage_metrics
from quarterbook.sources import archives, delimited, registry_files
from quarterbook.sources.archives import read_archives
from quarterbook.sources.delimited import Paths
from quarterbook.sources.registry_files import read_downloads
from quarterbook.sources.stage_files import write_csv
from quarterbook.sources.tables import table_path, write_table


def archive_members(
    spark: SparkSession, data_dir: str, archives_path: Paths | None = None
) -> DataFrame:
    """List the ledger files in all archives with their encoding, delimiter, size and status.

    A member's status is ``failed`` if it has a checksum mismatch, no header, an unclosed quote or a
    record with more fields than its header. An archive that cannot be opened is a ``bad_archive``.
    Only members with status ``ok`` are ingested.
    """
    return ingest.archive_members(read_archives(spark, data_dir, archives_path))


def scan_archives(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    archives_path: Paths | None = None,
) -> DataFrame:
    """Write every raw record of every ledger file, with its header, to ``raw_records``.

    Nothing is mapped, trimmed or filtered, so the table shows exactly what an operator submitted.
    An unreadable file produces a single ``error`` row instead of its records.
    """
    records_df = archives.scan_archives(read_archives(spark, data_dir, archives_path))
    folder = resolve_output_folder(spark, out_dir, "scan_archives")
    return write_table(records_df, table_path(folder, "raw_records")).rows


def header_drift(
    spark: SparkSession, data_dir: str, archives_path: Paths | None = None
) -> DataFrame:
    """Report schema drift by listing source column names and the target column each maps to.

    Ingestion ignores unrecognized columns, so a null ``target`` with a recent ``first_landed`` may
    need a new alias. ``clash_count`` is the number of files that map two columns to the same
    target.
    """
    return ingest.header_drift(read_archives(spark, data_dir, archives_path))


def duplicate_deliveries(
    spark: SparkSession, data_dir: str, archives_path: Paths | None = None
) -> DataFrame:
    """Find duplicate ledger files that would be double-counted.

    Files are compared by uncompressed content, regardless of name. Each duplicate is listed with
    the copy that landed first.
    """
    return ingest.duplicate_deliveries(read_archives(spark, data_dir, archives_path))


def scan_delimited(
    spark: SparkSession, data_dir: str, files_path: Paths | None = None
) -> DataFrame:
    """Return the raw records of standalone delimited files (default: the registry downloads)."""
    downloads = read_downloads(spark, data_dir, files_path)
    return delimited.scan_delimited(
        delimited.select_file_columns(downloads, registry_files.DOWNLOADS_TABLE)
    )


def scan_registry(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_path: Paths | None = None,
) -> DataFrame:
    """Read registry downloads into one table, listing unusable ones in ``rejected_files.csv``.

    Each file is read in its own dialect and header. One that is unreadable, or has no registration
    or no tax id column, gives a single ``rejected`` row.
    """
    records_df = registry_files.scan_registry(
        read_downloads(spark, data_dir, files_path)
    )
    folder = resolve_output_folder(spark, out_dir, "scan_registry")
    write_result = write_table(records_df, table_path(folder, "registry_records"))
    rejected_df, get_rejected_count = storage.observe_count(
        registry_files.rejected_files(write_result.rows)
    )
    write_csv(rejected_df, f"{folder}/rejected_files.csv")
    write_stage_metrics(
        spark,
        folder,
        "registry",
        records=write_result.row_count - get_rejected_count(),
        rejected_files=get_rejected_count(),
    )
    return write_result.rows.drop("fetched_at", "header")
