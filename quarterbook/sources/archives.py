"""Readers for landed ZIP archives and the ledger files they contain."""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterbook.sources import delimited
from quarterbook.sources.delimited import Paths, select_file_columns

ARCHIVES_TABLE = "filing_archives"
ARCHIVE_SUFFIX = ".zip"

# File pruning is skipped if the requested archives span more than this many data files.
MAX_NAMED_FILES = 10_000


def read_archives(
    spark: SparkSession, data_dir: str, paths: Paths | None = None
) -> DataFrame:
    """Read the ``filing_archives`` table, or ``paths`` (an equivalent table, ZIP files or folders)."""
    return delimited.read_files(spark, data_dir, ARCHIVES_TABLE, paths, ARCHIVE_SUFFIX)


def filter_archives_by_name(archives: DataFrame, names: DataFrame) -> DataFrame:
    """Filter to archives whose ``archive_name`` is in ``names``, before reading their contents.

    For a file listing, unmatched files are never opened. For a table, the scan is pruned to the
    data files that contain a matching archive, and their row groups are pruned by ``landed_at``.
    """
    names = names.select("archive_name")
    try:
        file_path_col = archives.metadataColumn("_metadata").file_path
    except AnalysisException:
        file_path_col = None
    if file_path_col is not None and "zip_bytes" in archives.columns:
        archive_locations = archives.select(
            "archive_name", "landed_at", file_path_col.alias("file")
        )
        matched_files = (
            archive_locations.join(names, "archive_name", "semi")
            .groupBy("file")
            .agg(F.min("landed_at").alias("since"))
            .take(MAX_NAMED_FILES + 1)
        )
        if len(matched_files) <= MAX_NAMED_FILES:
            min_landed_at = min(
                (row.since.isoformat() for row in matched_files), default=None
            )
            is_recent = F.col("landed_at") >= F.lit(min_landed_at).cast("timestamp_ntz")
            archives = archives.filter(
                file_path_col.isin([row.file for row in matched_files]) & is_recent
            )
    return archives.join(names, "archive_name", "semi")


def _rename_archive_columns(df: DataFrame) -> DataFrame:
    return df.withColumnsRenamed({"name": "archive_name", "arrived_at": "landed_at"})


def describe_members(archives: DataFrame) -> DataFrame:
    """Return one row per ledger file, plus one per archive that cannot be opened."""
    return _rename_archive_columns(
        delimited.describe_files(
            select_file_columns(archives, ARCHIVES_TABLE), zipped=True
        )
    )


def read_member_blocks(archives: DataFrame) -> DataFrame:
    """Read the ledger files as blocks of complete records for ``delimited.split_records``."""
    return _rename_archive_columns(
        delimited.read_blocks(
            select_file_columns(archives, ARCHIVES_TABLE), zipped=True
        )
    )


def scan_archives(archives: DataFrame) -> DataFrame:
    """Read the raw records of all ledger files, with one ``error`` row per unreadable file."""
    return _rename_archive_columns(
        delimited.read_raw_records(
            select_file_columns(archives, ARCHIVES_TABLE), zipped=True
        )
    )
