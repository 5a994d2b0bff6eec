"""Readers for the corpus tables: ``documents``, ``labels``, ``benchmark`` and ``conversations``."""

from pyspark.sql import DataFrame, SparkSession

from quarterbook.core import storage
from quarterbook.core.sizing import repartition_if_small, scale_shuffle_partitions
from quarterbook.sources.tables import table_path


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table with all of its columns, so that pipelines can pass them through."""
    path = storage.require_path(spark, table_path(data_dir, name))
    return scale_shuffle_partitions(spark.read.parquet(path))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(
        read_corpus_table(spark, data_dir, "documents"), "doc_id"
    )
