"""Exact aggregation over high-cardinality keys with bounded memory per task.

A plain ``groupBy`` first runs a partial aggregation over each file split. When few rows share a
key, that saves nothing and uses many times the split's size in memory. These helpers repartition
first, with a partition count based on the input size. Tables small enough to broadcast fit in a
single task, so they skip the repartition.
"""

import zlib
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterbook.core.joins import split_hot_keys, compute_salt_buckets
from quarterbook.core.sizing import fits_broadcast, estimate_in_memory_tasks

# Chunk size in which a scan task counts values, regardless of the size of its file split.
PIECE_BYTES = 16 << 20

# Buckets per group and column for every half task's worth of rows, to keep partitions balanced.
BUCKETS_PER_TASK = 4

_BUCKET_COUNTS_SCHEMA = (
    "key string, bucket int, cell array<string>, count array<long>, position int"
)


def repartition_for_grouping(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition ``df`` for a single-pass ``groupBy`` on ``keys``, without checking for skew."""
    return (
        df
        if fits_broadcast(df)
        else df.repartition(estimate_in_memory_tasks(df), *keys)
    )


def _repartition_and_split_skew(
    df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Return the non-skewed rows repartitioned by key, and the hot-key rows, if any.

    Hot keys are detected on a sample of one task's worth of rows. The sample only affects how rows
    are routed, not the result.
    """
    if fits_broadcast(df):
        return df, None
    num_partitions = estimate_in_memory_tasks(df)
    regular_df, hot_df = split_hot_keys(
        df, keys, num_partitions, df.sample(1 / num_partitions, seed=0)
    )
    return regular_df.repartition(num_partitions, *keys), hot_df


def aggregate_high_cardinality(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Compute ``groupBy(*keys).agg(*aggregates)``, pre-aggregating only hot keys before the shuffle."""
    regular_df, hot_df = _repartition_and_split_skew(df, keys)
    aggregated_df = regular_df.groupBy(*keys).agg(*aggregates)
    return (
        aggregated_df
        if hot_df is None
        else aggregated_df.union(hot_df.groupBy(*keys).agg(*aggregates))
    )


def aggregate_expanded(
    df: DataFrame,
    group_cols: Sequence[str],
    expand: Callable[[DataFrame], DataFrame],
    keys: Sequence[str],
    *aggregates: Column,
) -> DataFrame:
    """Apply the one-to-many transform ``expand``, then aggregate by ``group_cols`` and ``keys``.

    Groups that fit in one task are expanded after the shuffle. Larger groups are expanded first,
    so that ``keys`` distributes them across all partitions.
    """
    all_keys = [*group_cols, *keys]
    regular_df, hot_df = _repartition_and_split_skew(df, group_cols)
    aggregated_df = expand(regular_df).groupBy(*all_keys).agg(*aggregates)
    if hot_df is None:
        return aggregated_df
    return aggregated_df.union(
        aggregate_high_cardinality(expand(hot_df), all_keys, *aggregates)
    )


def _rechunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for batch in filter(len, batches):
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= PIECE_BYTES:
            yield pa.concat_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def _hash_cells(cells: pa.DictionaryArray) -> np.ndarray:
    """Hash each cell by its content alone, so that hashes are consistent across tasks."""
    distinct_values = (
        cells.dictionary.cast(pa.large_binary())
        .fill_null(b"")
        .to_numpy(zero_copy_only=False)
    )
    return np.fromiter(map(zlib.crc32, distinct_values), np.int64)[
        cells.indices.to_numpy()
    ]


def _count_by_bucket(
    keys: pa.DictionaryArray, num_buckets: np.ndarray, cells: pa.Array
) -> dict[str, pa.Array]:
    """Return one row per key and hash bucket, listing the distinct cell values and their counts."""
    cells = cells.dictionary_encode(null_encoding="encode")
    shape = len(keys.dictionary), num_buckets.max(), len(cells.dictionary)
    multi_index = keys.indices, _hash_cells(cells) % num_buckets, cells.indices
    codes, counts = np.unique(
        np.ravel_multi_index(multi_index, shape), return_counts=True
    )
    key_bucket_codes, cell_codes = np.divmod(codes, len(cells.dictionary))
    starts = np.flatnonzero(np.diff(key_bucket_codes, prepend=-1))
    key_codes, buckets = np.divmod(key_bucket_codes[starts], num_buckets.max())
    offsets = pa.array(np.append(starts, len(codes)), pa.int32())
    return {
        "key": keys.dictionary.take(key_codes),
        "bucket": pa.array(buckets, pa.int32()),
        "cell": pa.ListArray.from_arrays(offsets, cells.dictionary.take(cell_codes)),
        "count": pa.ListArray.from_arrays(offsets, counts),
    }


def _count_batches_by_bucket(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield partial counts per chunk. Input columns are the key, its bucket count, then the cells."""
    for chunk in _rechunk_batches(batches):
        keys, num_buckets, *columns = chunk.columns
        keys = keys.dictionary_encode(null_encoding="encode")
        for position, cells in enumerate(columns):
            bucket_counts = _count_by_bucket(keys, num_buckets.to_numpy(), cells)
            positions = np.full(len(bucket_counts["key"]), position, np.int32)
            yield pa.record_batch(bucket_counts | {"position": positions})


def count_column_values(
    df: DataFrame, group_col: str, columns: Sequence[str]
) -> DataFrame:
    """Return the ``count`` of each ``cell`` value in ``columns``, per string key ``group_col``.

    Values are compared as strings, and columns are identified by ``position``. Counts are
    pre-aggregated during the scan, so a frequent value is shuffled once per chunk. Values are
    hashed into buckets much smaller than a partition, and each bucket is packed into one shuffle
    row. A sample of ``group_col`` sets each group's bucket count; it only affects routing, not the
    result.
    """
    cells = [
        F.col(name).cast("string").alias(f"cell_{i}") for i, name in enumerate(columns)
    ]
    if fits_broadcast(df):
        exploded_df = df.select(
            group_col, F.posexplode(F.array(*cells)).alias("position", "cell")
        )
        return exploded_df.groupBy(group_col, "position", "cell").count()
    num_partitions = estimate_in_memory_tasks(df)
    salt_buckets = compute_salt_buckets(
        df.select(group_col).sample(1 / num_partitions, seed=0),
        [group_col],
        None,
        num_partitions,
    )
    num_buckets = F.lit(1 if salt_buckets is None else salt_buckets) * BUCKETS_PER_TASK
    partition_cols = ["key", "position", "bucket"]
    return (
        df.select(group_col, num_buckets.alias("ways"), *cells)
        .mapInArrow(_count_batches_by_bucket, _BUCKET_COUNTS_SCHEMA)
        .repartition(num_partitions, *partition_cols)
        .select(*partition_cols, F.inline(F.arrays_zip("cell", "count")))
        .groupBy(*partition_cols, "cell")
        .agg(F.sum("count").alias("count"))
        .select(F.col("key").alias(group_col), "position", "cell", "count")
    )
