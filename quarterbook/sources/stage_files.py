"""Read and write the text format used for stage outputs.

The format is ``;``-delimited UTF-8 with a header and RFC 4180 quoting, stored as a folder of part
files that are written and read in parallel. All values round-trip, except that empty strings are
read back as null.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from quarterbook.core import storage
from quarterbook.core.columns import (
    MissingColumnError,
    has_unique_order,
    get_source_order_columns,
)
from quarterbook.core.ordering import add_row_number
from quarterbook.core.sizing import scale_shuffle_partitions
from quarterbook.schemas import POSITION_SCHEMA

_CSV_OPTIONS = {
    "sep": ";",
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Multiline CSV and gzip files are not splittable, so cap the size that a single task has to read.
_RECORDS_PER_FILE = 5_000_000


def write_csv(
    df: DataFrame, path: str, mode: str = "overwrite", compression: str = "none"
) -> None:
    """Write ``df`` as CSV, overwriting ``path`` or appending to it according to ``mode``."""
    if mode == "overwrite":
        storage.check_safe_to_overwrite(df, path)
    writer = df.write.options(**_CSV_OPTIONS, maxRecordsPerFile=_RECORDS_PER_FILE)
    writer.option("zlib.compress.level", "BEST_SPEED")
    writer.csv(path, mode=mode, compression=compression, lineSep="\n")


def write_compressed(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write ``df`` as gzipped CSV part files, which unlike a single ZIP are written in parallel."""
    write_csv(df, path, mode, compression="gzip")


def export_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV to ``<path>.csv`` and as a compressed copy to ``<path>.csv.gz``."""
    storage.run_concurrently(
        df.sparkSession,
        lambda: write_csv(df, f"{path}.csv"),
        lambda: write_compressed(df, f"{path}.csv.gz"),
    )


def write_json(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with ``df`` as JSON Lines, including null fields."""
    df.write.json(
        storage.check_safe_to_overwrite(df, path),
        mode="overwrite",
        ignoreNullFields=False,
    )


def _build_csv_reader(spark: SparkSession):
    return spark.read.options(
        **_CSV_OPTIONS, multiLine=True, charToEscapeQuoteEscaping='"'
    )


def scan_stage(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read stage files with exactly the columns of ``schema``.

    A mismatched header, or a value that cannot be parsed as its column's type, fails the job.
    """
    reader = _build_csv_reader(spark).schema(schema)
    return reader.csv(
        storage.require_path(spark, path), enforceSchema=False, mode="FAILFAST"
    )


def read_stage(
    spark: SparkSession, path: str, required_schema: StructType | None = None
) -> DataFrame:
    """Read an upstream stage's Parquet or CSV output and check that it has the required columns.

    CSV columns get the types declared in ``required_schema``; extra columns remain strings. Rows
    without a unique ordering get a ``record_id``, ordered by any existing source order columns,
    then by file and position within the file.
    """
    required_schema = required_schema or StructType()
    sample_file = storage.find_first_data_file(spark, path)
    if sample_file is None:
        raise storage.MissingInputError(f"Input is empty: {path} holds no files.")
    is_parquet = sample_file.endswith(".parquet")
    if is_parquet:
        df = spark.read.parquet(path)
    else:
        declared_fields = {
            field.name: field for field in [*POSITION_SCHEMA, *required_schema]
        }
        header = _build_csv_reader(spark).csv(sample_file).columns
        fields = [
            declared_fields.get(name, StructField(name, StringType()))
            for name in header
        ]
        df = scan_stage(spark, path, StructType(fields))
    missing = [name for name in required_schema.names if name not in df.columns]
    if missing:
        raise MissingColumnError(
            f"{path} lacks the columns {missing}; it has {df.columns}."
        )
    scale_shuffle_partitions(df)
    if has_unique_order(df):
        return df
    # Each CSV file is read sequentially by a single task, so this ID increases in file order.
    row_index = (
        F.col("_metadata.row_index") if is_parquet else F.monotonically_increasing_id()
    )
    indexed_df = df.withColumns(
        {"_file": F.col("_metadata.file_path"), "_place": row_index}
    )
    order_cols = [*get_source_order_columns(df), "_file", "_place"]
    return add_row_number(indexed_df, order_cols, "record_id").drop("_file", "_place")
