"""Tests that high-cardinality aggregations are exact and keep task size bounded as input grows."""

import pytest
from pyspark.sql import functions as F

from quarterbook.core import grouping, sizing
from tests.support import assert_rows, largest_task_share, override_spark_conf


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch, without_broadcasts):
    """Lower the per-task memory budget to one task per 1,000 rows of `spark.range`."""
    monkeypatch.setattr(sizing, "HELD_BYTES_PER_TASK", 8000)


@pytest.mark.parametrize("size", [4000, 40_000])
def test_keys_per_task_stay_bounded_as_table_grows(spark, size):
    counts_df = grouping.aggregate_high_cardinality(
        spark.range(size), ["id"], F.count("*")
    )
    assert largest_task_share(counts_df) * size < 1200


def test_hot_and_null_keys_are_aggregated_exactly(skewed):
    aggregates = F.count("*"), F.min("id")
    actual_df = grouping.aggregate_high_cardinality(skewed, ["key"], *aggregates)
    assert_rows(actual_df, skewed.groupBy("key").agg(*aggregates))


def test_large_group_is_exploded_across_many_tasks(skewed):
    def explode_parts(df):
        return df.withColumn("part", F.explode(F.array("id", F.lit(-1), F.lit(None))))

    actual_df = grouping.aggregate_expanded(
        skewed, ["key"], explode_parts, ["part"], F.count("*")
    )
    assert_rows(actual_df, explode_parts(skewed).groupBy("key", "part").count())
    assert largest_task_share(actual_df) < 0.1


def test_value_counts_are_exact_across_chunks(spark, skewed, monkeypatch):
    monkeypatch.setattr(grouping, "PIECE_BYTES", 50_000)
    # Synthetic strings that differ only in case, padding or Unicode normalization form.
    similar_strings = F.lit(
        [None, "", " ", "a", "A", "a\t", "a\0", "\u00e9", "e\u0301", "\U0001f600", "a"]
    )
    df = skewed.select(
        "key",
        F.col("id").cast("string").alias("unique"),
        F.get(similar_strings, F.col("id") % 11).alias("alike"),
        F.lit(None).cast("string").alias("missing"),
    )
    exploded_df = df.selectExpr("key", "posexplode(array(unique, alike, missing))")
    with override_spark_conf(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "700"}
    ):
        actual_df = grouping.count_column_values(
            df, "key", ["unique", "alike", "missing"]
        )
        assert_rows(actual_df, exploded_df.groupBy("key", "pos", "col").count())


@pytest.mark.parametrize("size", [4000, 40_000])
@pytest.mark.parametrize("group_size", [400, 40_000])
def test_values_per_task_stay_bounded_as_table_or_groups_grow(spark, size, group_size):
    key_expr = f"string(id div {group_size}) as key"
    df = spark.range(size).selectExpr(key_expr, "string(id) as a", "hex(id) as b")
    assert (
        largest_task_share(grouping.count_column_values(df, "key", ["a", "b"])) * size
        < 2000
    )
