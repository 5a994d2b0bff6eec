"""Streaming jobs that ingest raw files: archives and registry downloads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterbook.core import storage
from quarterbook.core.files import list_files
from quarterbook.core.ordering import dedup_keep_first
from quarterbook.functions.money import sum_where
from quarterbook.operators import ingest
from quarterbook.operators.ledger import source_periods
from quarterbook.plans.outputs import resolve_output_folder
from quarterbook.schemas import INGESTED_SCHEMA
from quarterbook.sources import registry_files
from quarterbook.sources.archives import ARCHIVE_SUFFIX, ARCHIVES_TABLE
from quarterbook.sources.registry_files import DOWNLOADS_TABLE
from quarterbook.sources.tables import table_path
from quarterbook.sources.versioned import VersionedTable
from quarterbook.streaming.arrivals import (
    run_available_now,
    run_foreach_batch,
    upsert_streaming_aggregate,
    read_table_stream,
    read_landing_stream,
    read_parquet_stream,
)
from quarterbook.streaming.state import use_large_state_settings

# Column order matters: the tax id, then the sort keys that pick the latest download, then the payload.
_REGISTRY_ENTRY_SCHEMA = (
    "cnpj string, fetched_at timestamp_ntz, file_name string, reg_ans string, razao_social string,"
    " modalidade string, uf string"
)


def stream_archive_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Append expense lines from incoming archives to ``ingested`` and return totals per period.

    Unreadable archives and members are recorded in the same table with their own ``status``, so
    the file sink's commit log covers both data and error records. If ``landing_dir`` is set, the
    archives are read from the ZIP files in that directory.
    """
    output_dir = resolve_output_folder(spark, out_dir, "stream_archive_ingest")
    if landing_dir:
        landing_files = list_files(spark, [landing_dir], ARCHIVE_SUFFIX)
        archives_df = read_landing_stream(
            landing_files, output_dir, ARCHIVES_TABLE, files_per_batch
        )
    else:
        archives_df = read_table_stream(
            spark, data_dir, ARCHIVES_TABLE, files_per_batch
        )
    ingested_path = table_path(output_dir, "ingested")
    writer = (
        ingest.consolidate_files(archives_df)
        .writeStream.format("parquet")
        .option("path", ingested_path)
    )
    run_available_now(writer, output_dir)
    lines_df = ingest.filter_ingested_lines(
        spark.read.schema(INGESTED_SCHEMA).parquet(ingested_path)
    )
    filings_df = lines_df.groupBy("archive_name", "arquivo_origem", "reg_ans").agg(
        F.count("*").alias("line_count"), sum_where("vl_saldo_final").alias("total")
    )
    return (
        source_periods(filings_df)
        .groupBy("ano", "trimestre")
        .agg(
            F.count_distinct("archive_name").alias("archive_count"),
            F.sum("line_count").alias("line_count"),
            F.count_distinct("reg_ans").alias("operator_count"),
            sum_where("total").alias("total"),
        )
    )


def _get_latest_entries(entries_df: DataFrame) -> DataFrame:
    latest_entry = F.max(F.struct(*entries_df.drop("cnpj").columns))
    return (
        entries_df.groupBy("cnpj")
        .agg(latest_entry.alias("newest"), F.count("*").alias("file_count"))
        .select("cnpj", "newest.*", "file_count")
    )


def stream_registry_upsert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Upsert the most recently downloaded entry for each tax id into ``current_registry``.

    The first stream deduplicates each download, keeping the first entry per tax id, and the second
    upserts those entries. The second starts only after the first has committed all its batches, so
    it reads each batch exactly once. If ``landing_dir`` is set, the downloads are read from the
    files in that directory.
    """
    output_dir = resolve_output_folder(spark, out_dir, "stream_registry_upsert")
    if landing_dir:
        landing_files = list_files(spark, [landing_dir])
        downloads_df = read_landing_stream(
            landing_files, output_dir, DOWNLOADS_TABLE, files_per_batch
        )
    else:
        downloads_df = read_table_stream(
            spark, data_dir, DOWNLOADS_TABLE, files_per_batch
        )
    entries_table = VersionedTable(
        spark, f"{output_dir}/first_entries", _REGISTRY_ENTRY_SCHEMA
    )
    rejected_table = VersionedTable(
        spark, f"{output_dir}/rejected_files", "file_name string, columns_found string"
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        records_df = storage.materialize(registry_files.scan_registry(batch_df))
        with_cnpj_df = records_df.filter(F.col("cnpj").isNotNull()).drop(
            "status", "header"
        )
        deduped_df = dedup_keep_first(
            with_cnpj_df, ["cnpj", "file_name"], ["record_no"]
        )
        storage.run_concurrently(
            spark,
            lambda: entries_table.write(deduped_df, batch_id),
            lambda: rejected_table.write(
                registry_files.rejected_files(records_df), batch_id
            ),
        )

    run_foreach_batch(downloads_df, write_batch, entries_table.path)
    entries_df = read_parquet_stream(
        spark, f"{entries_table.path}/version=*/part-*", entries_table.schema
    )
    with use_large_state_settings(spark):
        current_df = upsert_streaming_aggregate(
            _get_latest_entries(entries_df), ["cnpj"], output_dir, "current_registry"
        )
    return current_df.drop("fetched_at")
