"""Deduplication, top-k, row numbering and medians that avoid moving a large group to one task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from quarterbook.core.joins import lookup_join, split_hot_keys
from quarterbook.core.storage import checkpoint

SortOrder = Sequence[Column | str]

# monotonically_increasing_id stores the row offset within a partition in its lower 33 bits.
_OFFSET_BITS = 33


def dedup_keep_first(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    count_as: str | None = None,
) -> DataFrame:
    """Keep the first row per key by ``order_by``, optionally adding the row count as ``count_as``.

    Uses an aggregation rather than a window, so each map task shuffles only one row per key.
    """
    other_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    count_cols = [count_as] if count_as else []
    first_rows_df = df.groupBy(*keys).agg(
        F.min(F.struct(*order_by, *other_cols)).alias("_first"),
        *(F.count("*").alias(name) for name in count_cols),
    )
    return first_rows_df.select(*keys, "_first.*", *count_cols).select(
        *df.columns, *count_cols
    )


def dedup_keep_first_by_min(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Like ``dedup_keep_first``, for rows that mostly differ only in the first numeric sort column.

    Spark uses a sort aggregate for the minimum of a struct but a hash aggregate for a number. So
    rows are first hash-aggregated on all other columns, and only that result is sorted. The output
    also includes each key's row ``count``.
    """
    numeric_col = next(
        name for name in order_by if isinstance(df.schema[name].dataType, NumericType)
    )
    first_row = F.min(F.struct(*order_by, *df.drop(*keys, *order_by).columns))
    return (
        df.groupBy(*df.drop(numeric_col).columns)
        .agg(F.min(numeric_col).alias(numeric_col), F.count("*").alias("count"))
        .groupBy(*keys)
        .agg(first_row.alias("_first"), F.sum("count").alias("count"))
        .select(*keys, "_first.*", "count")
    )


def top_k(df: DataFrame, order_by: SortOrder, k: int) -> DataFrame:
    """Return the top ``k`` rows, with a 1-based ``rank_no`` as the first column.

    Each task keeps its local top ``k``. These are merged into one sorted partition, where a row's
    position is its rank.
    """
    rank = (F.monotonically_increasing_id() + 1).cast("int")
    return df.orderBy(*order_by).limit(k).select(rank.alias("rank_no"), "*")


def top_k_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: SortOrder,
    k: int,
    rank_col: str = "rank_no",
) -> DataFrame:
    """Return the top ``k`` rows per group. Spark also applies the limit before the shuffle."""
    window = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn(rank_col, F.row_number().over(window)).filter(
        F.col(rank_col) <= k
    )


def range_partition_with_offsets(df: DataFrame, order_by: SortOrder) -> DataFrame:
    """Sort ``df`` into balanced partitions, adding the partition id ``_slice`` and row ``_offset``.

    Partitions are ranges of the full sort key, so a large group spans several. The range bounds
    are sampled and could change between actions, so the result is checkpointed to pin them.
    """
    position = F.col("_position")
    sorted_df = df.orderBy(*order_by).withColumn(
        "_position", F.monotonically_increasing_id()
    )
    return (
        checkpoint(sorted_df)
        .withColumns(
            {
                "_slice": F.shiftright(position, _OFFSET_BITS).cast("int"),
                "_offset": position.bitwiseAND(2**_OFFSET_BITS - 1),
            }
        )
        .drop("_position")
    )


def get_group_spans(partitioned_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each group's span in each partition of a ``range_partition_with_offsets`` result.

    A span starts at offset ``_start`` and has ``_size`` rows. ``_before`` of the group's
    ``_group_size`` rows are in earlier partitions. The window only processes one row per span.
    """
    group_window = Window.partitionBy(*keys)
    spans_df = partitioned_df.groupBy(*keys, "_slice").agg(
        F.min("_offset").alias("_start"), F.count("*").alias("_size")
    )
    return spans_df.withColumns(
        {
            "_before": F.sum("_size").over(group_window.orderBy("_slice"))
            - F.col("_size"),
            "_group_size": F.sum("_size").over(group_window),
        }
    )


def add_row_number(df: DataFrame, order_by: SortOrder, output_col: str) -> DataFrame:
    """Add a global 1-based row number, computed in parallel, and return the rows in that order."""
    partitioned_df = range_partition_with_offsets(df, order_by)
    partition_sizes = dict(partitioned_df.groupBy("_slice").count().collect())
    starts = accumulate(
        (
            partition_sizes.get(index, 0)
            for index in range(max(partition_sizes, default=0))
        ),
        initial=1,
    )
    first_row_numbers = F.expr(f"array({', '.join(f'{start}L' for start in starts)})")
    row_number = first_row_numbers[F.col("_slice")] + F.col("_offset")
    return partitioned_df.withColumn(output_col, row_number).drop("_slice", "_offset")


def add_group_row_number(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder, output_col: str
) -> DataFrame:
    """Add a 1-based row number within each group, for groups of any size. Keys must not be null."""
    partitioned_df = range_partition_with_offsets(df, [*keys, *order_by])
    shift = F.col("_before") - F.col("_start") + 1
    shifts_df = get_group_spans(partitioned_df, keys).select(
        *keys, "_slice", shift.alias("_shift")
    )
    row_number = F.col("_offset") + F.col("_shift")
    return partitioned_df.join(shifts_df, [*keys, "_slice"]).select(
        *df.columns, row_number.alias(output_col)
    )


def compute_median_bounds(
    df: DataFrame, keys: Sequence[str], value_col: str, id_col: str
) -> DataFrame:
    """Return each group's ``row_count`` and its exact ``low`` and ``high`` medians.

    The two are equal when the count is odd. ``id_col`` is a tiebreaker that lets the sort split a
    long run of equal values across partitions.
    """
    partitioned_df = range_partition_with_offsets(
        df.select(*keys, value_col, id_col), [*keys, value_col, id_col]
    )
    median_offsets = F.expr(
        "array((_group_size - 1) div 2 - _before, _group_size div 2 - _before)"
    )
    median_positions_df = (
        get_group_spans(partitioned_df, keys)
        .withColumn("_step", F.explode(median_offsets))
        .filter("_step >= 0 and _step < _size")
        .select("_slice", F.expr("_start + _step").alias("_offset"), "_group_size")
    )
    return (
        partitioned_df.join(median_positions_df, ["_slice", "_offset"])
        .groupBy(*keys)
        .agg(
            F.max("_group_size").alias("row_count"),
            F.min(value_col).alias("low"),
            F.max(value_col).alias("high"),
        )
    )


def with_median_bounds(
    df: DataFrame, keys: Sequence[str], value_col: str, id_col: str
) -> DataFrame:
    """Add each group's ``compute_median_bounds`` columns to its rows. Keys must not be null.

    Groups that fit in one task use a single shuffle and a window. Only hot keys are range-partitioned.
    """
    ordered_window = Window.partitionBy(*keys).orderBy(value_col)
    group_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def value_at(position_expr: str) -> Column:
        return F.max(
            F.when(F.col("_position") == F.expr(position_expr), F.col(value_col))
        ).over(group_window)

    regular_df, hot_df = split_hot_keys(df, keys)
    numbered_df = regular_df.withColumns(
        {
            "_position": F.row_number().over(ordered_window),
            "row_count": F.count("*").over(group_window),
        }
    )
    with_bounds_df = numbered_df.withColumns(
        {
            "low": value_at("(row_count + 1) div 2"),
            "high": value_at("row_count div 2 + 1"),
        }
    ).drop("_position")
    if hot_df is None:
        return with_bounds_df
    hot_bounds_df = compute_median_bounds(hot_df, keys, value_col, id_col)
    return with_bounds_df.unionByName(
        lookup_join(hot_df, hot_bounds_df, keys, spread_by=[id_col, value_col])
    )
