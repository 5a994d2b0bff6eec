"""State store settings for streaming aggregations. A query reads these settings when it starts."""

from contextlib import AbstractContextManager

from pyspark.sql import SparkSession

from quarterbook.core.sizing import temporary_settings

SMALL_STATE_PARTITIONS = 4

_ROCKSDB_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def use_large_state_settings(spark: SparkSession) -> AbstractContextManager[None]:
    """Use RocksDB instead of the heap for state that grows with the data, unless already configured."""
    defaults = {
        key: value
        for key, value in _ROCKSDB_SETTINGS.items()
        if spark.conf.get(key, None) is None
    }
    return temporary_settings(spark, defaults)


def use_small_state_settings(spark: SparkSession) -> AbstractContextManager[None]:
    """Use few shuffle partitions for small, date-keyed state, since each writes files every batch."""
    return temporary_settings(
        spark, {"spark.sql.shuffle.partitions": str(SMALL_STATE_PARTITIONS)}
    )
