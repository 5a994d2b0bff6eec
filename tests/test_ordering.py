"""Tests that deduplication, row numbers and medians are exact and spread hot keys across tasks."""

import random
import statistics
from collections import defaultdict

from pyspark.sql import functions as F

from quarterbook.core import ordering
from tests.support import assert_rows, largest_task_share, override_spark_conf


def test_dedup_keeps_entire_first_row(spark):
    rows = [("a", 2, "x"), ("a", 1, None), (None, 4, "y"), (None, 3, "z")]
    df = spark.createDataFrame(rows, "key string, position int, value string")
    deduped_df = ordering.dedup_keep_first(df, ["key"], ["position"], count_as="count")
    assert_rows(deduped_df, [("a", 1, None, 2), (None, 3, "z", 2)])


def test_global_row_numbers_are_assigned_in_parallel(skewed, without_broadcasts):
    numbered_df = ordering.add_row_number(skewed, [F.desc("id")], "number")
    assert [row.number for row in numbered_df.collect()] == list(range(1, 30_001))
    assert numbered_df.filter("number != 30000 - id").isEmpty()
    assert largest_task_share(numbered_df) < 0.4


def test_hot_key_rows_are_numbered_across_partitions(spark, skewed, without_broadcasts):
    with override_spark_conf(spark, {"spark.sql.shuffle.partitions": "16"}):
        numbered_df = ordering.add_group_row_number(
            skewed.dropna(), ["key"], ["id"], "number"
        )
        hot_key_df = numbered_df.filter("key = 'hot'").select("id", "number")
        assert_rows(hot_key_df, [(3 * index, index + 1) for index in range(10_000)])
        assert largest_task_share(numbered_df) < 0.3


def test_median_bounds_are_exact(spark, without_broadcasts):
    rng = random.Random(3)
    rows = [(n, rng.choice([0, n % 200]), rng.randrange(40) ** 3) for n in range(3001)]
    values_by_key = defaultdict(list)
    for _, key, value in rows:
        values_by_key[key].append(value)
    expected = [
        (
            key,
            len(values),
            statistics.median_low(values),
            statistics.median_high(values),
        )
        for key, values in values_by_key.items()
    ]
    df = spark.createDataFrame(rows, "id int, key int, value int")
    assert_rows(ordering.compute_median_bounds(df, ["key"], "value", "id"), expected)
    stats_by_key = {key: stats for key, *stats in expected}
    with_bounds_df = ordering.with_median_bounds(df, ["key"], "value", "id")
    assert_rows(with_bounds_df, [(*row, *stats_by_key[row[1]]) for row in rows])


def test_hot_key_median_is_computed_in_parallel(spark, skewed, without_broadcasts):
    constant_value_df = skewed.dropna().withColumn("value", F.lit(7))
    with override_spark_conf(spark, {"spark.sql.shuffle.partitions": "16"}):
        with_bounds_df = ordering.with_median_bounds(
            constant_value_df, ["key"], "value", "id"
        )
        assert largest_task_share(with_bounds_df) < 0.2
