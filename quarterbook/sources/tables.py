"""Parquet table I/O: read inputs with their declared schemas and write stage outputs."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterbook.core import storage
from quarterbook.core.sizing import temporary_settings, scale_shuffle_partitions
from quarterbook.schemas import TABLE_SCHEMAS

# Regardless of session config, overwrite the whole table and write the _SUCCESS marker that
# restarts check for.
_WRITE_OPTIONS = {
    "partitionOverwriteMode": "static",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
}

# Let each task keep a few partition writers open instead of sorting all its rows by partition.
_CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "4"}


class WriteResult(NamedTuple):
    """The result of a table write: the data read back from storage and its row count."""

    rows: DataFrame
    row_count: int


def table_path(data_dir: str, table: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{table}.parquet"


def read_table_at(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read the file or folder at ``path`` with the declared schema of ``table``."""
    return scale_shuffle_partitions(
        spark.read.schema(TABLE_SCHEMAS[table]).parquet(
            storage.require_path(spark, path)
        )
    )


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return read_table_at(spark, table_path(data_dir, table), table)


def read_exports(spark: SparkSession, path: str) -> DataFrame:
    """Read Parquet ledger exports as one table, merging their schemas.

    Each row gets its source file name and record number, matching rows read from archives.
    """
    exports_df = spark.read.parquet(storage.require_path(spark, path), mergeSchema=True)
    return scale_shuffle_partitions(exports_df).withColumns(
        {
            "archive_name": F.lit(""),
            "member_path": F.col("_metadata.file_path"),
            "record_no": F.col("_metadata.row_index") + 1,
            "arquivo_origem": F.expr(
                "url_decode(replace(_metadata.file_name, '+', '%2B'))"
            ),
        }
    )


def write_table(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    sort_by: Sequence[str] = (),
) -> WriteResult:
    """Overwrite the entire table at ``path`` with ``df``.

    The output is partitioned by ``partition_by``, and each file is sorted by ``sort_by``.
    """
    observed_df, get_row_count = storage.observe_count(df)
    if sort_by:
        observed_df = observed_df.sortWithinPartitions(*partition_by, *sort_by)
    writer = observed_df.write.mode("overwrite").options(**_WRITE_OPTIONS)
    settings = _CONCURRENT_WRITER_SETTINGS if partition_by and not sort_by else {}
    with temporary_settings(df.sparkSession, settings):
        writer.partitionBy(*partition_by).parquet(
            storage.check_safe_to_overwrite(df, path)
        )
    stored_df = df.sparkSession.read.schema(df.schema).parquet(path)
    return WriteResult(
        stored_df.select(*df.columns) if partition_by else stored_df, get_row_count()
    )
