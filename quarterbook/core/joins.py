"""Skew-safe joins between a large table and a lookup table.

The registry and the operator dimension grow with the data, so they cannot always be broadcast.
A single operator can account for a third of all lines, so a plain shuffle join would be skewed.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterbook.core.sizing import fits_broadcast, get_shuffle_partitions
from quarterbook.core.storage import materialize

# Only this many of the most frequent keys are salted; any other has under 1/2000 of the rows.
MAX_SALTED_KEYS = 2000

# Key frequencies in a stream are not known up front, so every key gets this many salt buckets.
STREAM_SALT_BUCKETS = 16

_SALT_COLUMN = "_lookup_salt"


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "left",
    *,
    spread_by: Sequence[Column | str],
    bounded_by: DataFrame | None = None,
    counts: DataFrame | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Run an inner, left, semi or anti equi-join without sending a hot key to a single task.

    The lookup is broadcast if it is small enough. The planner overestimates the output of joins
    and aggregations, so the size check can use ``bounded_by``, a table whose size is an upper bound
    for the lookup. If that check fails, the lookup is materialized and measured. If it is still too
    large, a salted shuffle join distributes each hot key across several partitions.

    ``spread_by`` lists columns that vary within a join key, such as a row id. The salt is derived
    from their hash, so it is deterministic across task retries.
    Detecting hot keys takes a pass over ``rows``, unless ``counts`` provides each key's ``count``.
    ``tasks`` sets the salted join's partition count, defaulting to the session's shuffle partitions.
    """
    on = list(on)
    if fits_broadcast(lookup if bounded_by is None else bounded_by):
        return rows.join(F.broadcast(lookup), on, how)
    if not rows.isStreaming and fits_broadcast(rows):
        # The whole left side fits in one task, so skew is harmless.
        return rows.join(lookup, on, how)
    lookup = materialize(lookup)
    if fits_broadcast(lookup):
        return rows.join(F.broadcast(lookup), on, how)
    return salted_join(
        rows, lookup, on, how, spread_by=spread_by, counts=counts, tasks=tasks
    )


def find_hot_keys(
    rows: DataFrame,
    on: Sequence[str],
    weight: Column | int = 1,
    tasks: int | None = None,
) -> dict[int, int]:
    """Return ``{key hash: salt bucket count}`` for keys larger than half an average partition."""
    total_buckets = 2 * (tasks or get_shuffle_partitions(rows))
    weighted_df = rows.select(
        F.xxhash64(*on).alias("key"), F.lit(weight).alias("count")
    )
    key_counts_df = weighted_df.rollup("key").agg(F.sum("count").alias("count"))
    top_counts = key_counts_df.orderBy(F.desc("count"), "key").take(
        min(total_buckets, MAX_SALTED_KEYS) + 1
    )
    if not top_counts:
        return {}
    (_, total), *top_keys = top_counts
    return {
        key: math.ceil(count * total_buckets / total)
        for key, count in top_keys
        if count * total_buckets > total
    }


def split_hot_keys(
    rows: DataFrame,
    on: Sequence[str],
    tasks: int | None = None,
    sample: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``rows`` into non-skewed rows and hot-key rows (``None`` if there are no hot keys).

    ``find_hot_keys`` runs on ``sample`` if given. Either way, each row is in exactly one output.
    """
    hot_keys = find_hot_keys(rows if sample is None else sample, on, tasks=tasks)
    if not hot_keys:
        return rows, None
    is_hot = F.xxhash64(*on).isin(*hot_keys)
    return rows.filter(~is_hot), rows.filter(is_hot)


def compute_salt_buckets(
    rows: DataFrame, on: Sequence[str], counts: DataFrame | None, tasks: int | None
) -> Column | None:
    """Return a column with each key's salt bucket count, or ``None`` if no key needs salting."""
    if rows.isStreaming:
        return F.lit(STREAM_SALT_BUCKETS)
    keys_df, weight = (rows, 1) if counts is None else (counts, F.col("count"))
    hot_keys = find_hot_keys(keys_df, on, weight, tasks)
    if not hot_keys:
        return None
    key_hash = F.xxhash64(*on)
    buckets_by_key = F.expr(
        f"map({', '.join(f'{hot_key}L, {count}' for hot_key, count in hot_keys.items())})"
    )
    return F.when(key_hash.isin(*hot_keys), buckets_by_key[key_hash]).otherwise(1)


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "left",
    *,
    spread_by: Sequence[Column | str],
    counts: DataFrame | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Run a shuffle join that salts hot keys and replicates only those keys' lookup rows."""
    join_keys = list(on)
    salt_buckets = compute_salt_buckets(rows, on, counts, tasks)
    if salt_buckets is not None:
        rows = rows.withColumn(_SALT_COLUMN, F.pmod(F.hash(*spread_by), salt_buckets))
        lookup = lookup.withColumn(
            _SALT_COLUMN, F.explode(F.sequence(F.lit(0), salt_buckets - 1))
        )
        join_keys.append(_SALT_COLUMN)
    if tasks:
        rows = rows.repartition(tasks, *join_keys)
        lookup = lookup.repartition(tasks, *join_keys)
    return rows.join(lookup, join_keys, how).drop(_SALT_COLUMN)
