"""Read input files as a stream and run streaming queries until all available data is processed."""

import re
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from quarterbook.core import storage
from quarterbook.core.files import LISTING_SCHEMA
from quarterbook.schemas import TABLE_SCHEMAS
from quarterbook.sources.delimited import listing_to_table
from quarterbook.sources.tables import table_path
from quarterbook.sources.versioned import KeyedTable

# Input bytes per shuffle partition in each micro-batch. This keeps a partition small enough for an
# executor regardless of backlog size, and limits reprocessing after a failure to one batch.
BATCH_BYTES_PER_PARTITION = 256 << 20

# By default Spark ignores files more than a week older than the newest file it has seen.
MAX_FILE_AGE = "36500d"


def _get_max_batch_bytes(spark: SparkSession) -> int:
    return (
        int(spark.conf.get("spark.sql.shuffle.partitions")) * BATCH_BYTES_PER_PARTITION
    )


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the Parquet files arriving at ``path``, a folder or a glob."""
    reader = spark.readStream.schema(schema).option("maxFileAge", MAX_FILE_AGE)
    if files_per_batch:
        return reader.option("maxFilesPerTrigger", files_per_batch).parquet(path)
    return reader.option("maxBytesPerTrigger", _get_max_batch_bytes(spark)).parquet(
        path
    )


def read_table_stream(
    spark: SparkSession, data_dir: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the input ``table``, either a folder that receives new files or a single file."""
    path = storage.require_path(spark, table_path(data_dir, table))
    if not storage.is_directory(spark, path):
        # The file source requires a folder or a glob, so build a glob matching only this file.
        path = re.sub(r"(.)\Z", r"[\1]", path)
    return read_parquet_stream(spark, path, TABLE_SCHEMAS[table], files_per_batch)


def read_landing_stream(
    listing_df: DataFrame, folder: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the files in ``listing_df``, using the column names of ``table``.

    New file names are appended to a log in ``folder``, one log file per micro-batch, and the stream
    reads that log. Each file is read only once, so it must be moved into place atomically.
    """
    spark = listing_df.sparkSession
    log_path = table_path(folder, "arrivals")
    if storage.exists(spark, log_path):
        listing_df = listing_df.join(
            spark.read.schema(LISTING_SCHEMA).parquet(log_path), "name", "anti"
        )
    file_count, total_bytes = listing_df.agg(
        F.count("*"), F.zeroifnull(F.sum("size"))
    ).first()
    if file_count or not storage.exists(spark, log_path):
        batched_df = listing_df.repartition(
            total_bytes // _get_max_batch_bytes(spark) + 1, "name"
        )
        batched_df.write.option("maxRecordsPerFile", files_per_batch or 0).parquet(
            log_path, "append"
        )
    return listing_to_table(
        read_parquet_stream(spark, log_path, LISTING_SCHEMA, files_per_batch=1), table
    )


def run_available_now(writer: DataStreamWriter, folder: str) -> None:
    """Run a streaming query until all available data is processed, checkpointing in ``folder``."""
    checkpointed_writer = writer.option("checkpointLocation", f"{folder}/checkpoint")
    checkpointed_writer.trigger(availableNow=True).start().awaitTermination()


def run_foreach_batch(
    stream_df: DataFrame, write_batch: Callable[[DataFrame, int], None], folder: str
) -> None:
    """Call ``write_batch`` with each micro-batch's new or updated rows and its batch ID.

    After an interruption the last batch is replayed with the same ID and rows, so ``write_batch``
    must be idempotent, overwriting its output for that ID. Its intermediate tables are removed
    after each batch.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with storage.scratch_space(batch_df.sparkSession):
            write_batch(batch_df, batch_id)

    run_available_now(
        stream_df.writeStream.outputMode("update").foreachBatch(process_batch), folder
    )


def upsert_streaming_aggregate(
    agg_df: DataFrame, keys: Sequence[str], folder: str, table_name: str
) -> DataFrame:
    """Upsert a streaming aggregate into the keyed table ``table_name`` and return the full table.

    Spark keeps the running aggregates in its state store, and each micro-batch writes only the keys
    it updated, so its cost scales with the new data rather than the table size.
    """
    table = KeyedTable(
        agg_df.sparkSession, f"{folder}/{table_name}", agg_df.schema, keys
    )
    run_foreach_batch(agg_df, table.write, folder)
    table.compact()
    return table.current()
