"""Broadcast and partition sizing based on planner statistics. Nothing here triggers a Spark job."""

import re
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
_AUTO_SCALE_SHUFFLES_KEY = "spark.quarterbook.widenShuffles"

# Input bytes per initial shuffle partition, and a cap on the count that Spark can still track.
BYTES_PER_PARTITION = 64 << 20
MAX_PARTITIONS = 1 << 15

# On-disk bytes per task for steps that hold their rows in memory, where they are 20 times larger.
HELD_BYTES_PER_TASK = 4 << 20

# The planner's default size estimate for a table without statistics.
_UNKNOWN_BYTES = 2**63 - 1

_SIZE_UNITS = ("", "k", "m", "g", "t", "p")


def _parse_byte_size(size_str: str) -> int:
    """Parse a Spark size string such as ``10MB``, ``10485760b`` or ``-1`` into bytes."""
    number, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)b?", size_str.strip().lower()
    ).groups()
    return int(number) * 1024 ** _SIZE_UNITS.index(unit)


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the planner's size estimate, which is based on file size and far too high after a join."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether ``rows`` is within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = rows.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold")
    return estimate_size_bytes(rows) <= _parse_byte_size(threshold)


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the initial number of shuffle partitions, before AQE coalesces small ones."""
    conf = rows.sparkSession.conf
    return int(
        conf.get(INITIAL_PARTITIONS_KEY, None)
        or conf.get("spark.sql.shuffle.partitions")
    )


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str | None]
) -> Iterator[None]:
    """Override session config within the block. A value of ``None`` unsets the key."""

    def apply_settings(values: Mapping[str, str | None]) -> None:
        for name, value in values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)

    original_settings = {name: spark.conf.get(name, None) for name in settings}
    apply_settings(settings)
    try:
        yield
    finally:
        apply_settings(original_settings)


def auto_scale_shuffles(spark: SparkSession) -> AbstractContextManager[None]:
    """Scale shuffle partitions with input size within the block, and restore the config on exit."""
    initial_partitions = spark.conf.get(INITIAL_PARTITIONS_KEY, None)
    return temporary_settings(
        spark,
        {_AUTO_SCALE_SHUFFLES_KEY: "true", INITIAL_PARTITIONS_KEY: initial_partitions},
    )


def scale_shuffle_partitions(table: DataFrame) -> DataFrame:
    """Return ``table``, scaling shuffle partitions to its size if inside ``auto_scale_shuffles``.

    The partition count is never lowered, and AQE coalesces partitions that turn out to be small.
    """
    conf = table.sparkSession.conf
    if conf.get(_AUTO_SCALE_SHUFFLES_KEY, None):
        target_partitions = min(
            estimate_size_bytes(table) // BYTES_PER_PARTITION, MAX_PARTITIONS
        )
        if target_partitions > get_shuffle_partitions(table):
            conf.set(INITIAL_PARTITIONS_KEY, target_partitions)
    return table


def estimate_compute_tasks(rows: DataFrame, bytes_per_task: int) -> int:
    """Estimate the task count for a step that is compute-heavy relative to the size of ``rows``.

    Spark sizes tasks by bytes, which would leave most cores idle on such a step.
    """
    max_tasks = get_shuffle_partitions(rows)
    target_tasks = (
        max_tasks
        if rows.isStreaming
        else min(estimate_size_bytes(rows) // bytes_per_task, max_tasks)
    )
    return max(target_tasks, rows.sparkSession.sparkContext.defaultParallelism)


def estimate_scan_tasks(rows: DataFrame, bytes_per_task: int | None = None) -> int:
    """Estimate the task count as one per ``bytes_per_task`` of the source tables of ``rows``.

    The default is ``spark.sql.files.maxPartitionBytes``. Unlike ``estimate_compute_tasks``, the
    result is not capped at the session's shuffle partitions. Those are only a fallback for when a
    table has no size statistics.
    """
    spark = rows.sparkSession
    leaves = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    total_bytes = sum(
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )
    if total_bytes >= _UNKNOWN_BYTES:
        return get_shuffle_partitions(rows)
    split_bytes = bytes_per_task or _parse_byte_size(
        spark.conf.get("spark.sql.files.maxPartitionBytes")
    )
    return max(
        min(-(-total_bytes // split_bytes), MAX_PARTITIONS),
        spark.sparkContext.defaultParallelism,
    )


def estimate_in_memory_tasks(rows: DataFrame) -> int:
    """Estimate the task count for a step that holds each partition of ``rows`` in memory."""
    return estimate_scan_tasks(rows, HELD_BYTES_PER_TASK)


def repartition_if_small(table: DataFrame, *partition_cols: str) -> DataFrame:
    """Repartition a table whose scan is too small to use all cores, ahead of an expensive step."""
    spark = table.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    min_split_bytes = _parse_byte_size(
        spark.conf.get("spark.sql.files.openCostInBytes")
    )
    is_small = estimate_size_bytes(table) < num_cores * min_split_bytes
    return table.repartition(num_cores, *partition_cols) if is_small else table
