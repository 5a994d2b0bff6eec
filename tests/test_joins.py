"""Tests that lookup joins match a regular join while spreading hot keys across tasks."""

import pytest

from quarterbook.core import joins, sizing
from tests.support import assert_rows, largest_task_share, override_spark_conf


@pytest.fixture
def lookup(spark):
    rows = [("hot", 1), ("hot", 2), (None, 3), *((str(key), key) for key in range(400))]
    return spark.createDataFrame(rows, "key string, value int")


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_regular_join(skewed, lookup, without_broadcasts, how):
    joined_df = joins.lookup_join(skewed, lookup, ["key"], how, spread_by=["id"])
    assert_rows(joined_df, skewed.join(lookup, "key", how))


def test_salted_join_spreads_hot_and_null_keys(
    spark, skewed, lookup, without_broadcasts
):
    with override_spark_conf(spark, {"spark.sql.shuffle.partitions": "32"}):
        assert largest_task_share(skewed.join(lookup, "key", "left")) >= 0.5
        salted_df = joins.lookup_join(skewed, lookup, ["key"], spread_by=["id"])
        assert largest_task_share(salted_df) < 0.15


def test_only_lookups_within_size_limit_are_broadcast(spark):
    assert sizing.fits_broadcast(spark.range(10))
    assert not sizing.fits_broadcast(spark.range(10**10))
    assert not sizing.fits_broadcast(
        spark.range(10**15).join(spark.range(10**15), "id")
    )
