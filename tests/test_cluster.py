"""Tests for cluster requirements: shared scratch storage, shuffle sizing and safe task retries."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrameWriter

from quarterbook.core import sizing, storage
from quarterbook.core.ordering import add_row_number
from quarterbook.operators.consolidation import consolidate
from quarterbook.plans.expenses_sql import CONSOLIDATE_EXPENSES
from quarterbook.sources.tables import read_table, write_table
from tests.support import assert_matches_sql, assert_rows, override_spark_conf


def get_input_file(df) -> Path:
    (uri,) = df.inputFiles()
    return Path(urlparse(uri).path)


def fail_first_attempt(df):
    """Return the same rows, but fail each task's first attempt after it emits all its output."""

    def yield_then_fail(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("lost in the test")

    return df.mapInArrow(yield_then_fail, df.schema)


def test_materialize_writes_to_session_checkpoint_dir(spark):
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or storage.get_shared_dir(
        spark
    )
    df = storage.materialize(spark.range(1, numPartitions=1))
    assert get_input_file(df).is_relative_to(urlparse(shared_dir).path)


def test_cluster_does_not_fall_back_to_local_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    session = SimpleNamespace(sparkContext=context, conf={})
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.get_shared_dir(session)


def test_scratch_space_cleans_up_only_its_own_tables(spark):
    def materialize_file() -> Path:
        return get_input_file(storage.materialize(spark.range(1, numPartitions=1)))

    earlier_file = materialize_file()
    with pytest.raises(InterruptedError), storage.scratch_space(spark):
        outer_file = materialize_file()
        with storage.scratch_space(spark):
            (inner_file,) = storage.run_concurrently(spark, materialize_file)
        assert outer_file.exists() and not inner_file.exists()
        raise InterruptedError("stopped by the test")
    later_file = materialize_file()
    assert (
        earlier_file.exists()
        and later_file.exists()
        and not outer_file.parent.parent.exists()
    )


def test_shuffle_partitions_scale_with_input_only_within_job(spark):
    small_df, gigabyte_df, petabyte_df = (
        spark.range(2**power) for power in (10, 30, 50)
    )
    default_partitions = sizing.get_shuffle_partitions(small_df)
    original_conf = spark.conf.getAll
    with sizing.auto_scale_shuffles(spark):
        dfs = map(
            sizing.scale_shuffle_partitions,
            (small_df, gigabyte_df, small_df, petabyte_df),
        )
        partition_counts = [sizing.get_shuffle_partitions(df) for df in dfs]
    assert partition_counts == [default_partitions, 128, 128, sizing.MAX_PARTITIONS]
    sizing.scale_shuffle_partitions(petabyte_df)
    assert spark.conf.getAll == original_conf


def test_scan_task_estimate_uses_source_sizes_not_join_estimate(spark):
    large_df = spark.range(2**30)
    no_stats_df = spark.createDataFrame([(1,)], "id long")
    dfs = large_df, large_df.join(large_df, "id"), spark.range(1), no_stats_df
    cores = spark.sparkContext.defaultParallelism
    default_partitions = sizing.get_shuffle_partitions(large_df)
    assert list(map(sizing.estimate_scan_tasks, dfs)) == [
        64,
        128,
        cores,
        default_partitions,
    ]


@pytest.mark.parametrize(
    "threshold, fits", [("8k", True), ("1MB", True), ("8191b", False)]
)
def test_broadcast_threshold_accepts_size_units(spark, threshold, fits):
    with override_spark_conf(
        spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}
    ):
        assert sizing.fits_broadcast(spark.range(1024)) is fits


def test_task_retries_do_not_drop_or_duplicate_rows(
    spark, awkward_dir, without_broadcasts, tmp_path
):
    ledger_df = fail_first_attempt(read_table(spark, awkward_dir, "ledger_lines"))
    consolidated_df = consolidate(
        ledger_df, read_table(spark, awkward_dir, "operator_registry")
    )
    stored_table = write_table(
        fail_first_attempt(consolidated_df).drop("entry_id"), str(tmp_path)
    )
    assert_matches_sql(stored_table.rows, awkward_dir, CONSOLIDATE_EXPENSES)
    assert stored_table.row_count == stored_table.rows.count()


def test_row_numbers_are_deterministic_across_task_retries(spark, without_broadcasts):
    numbered_df = fail_first_attempt(
        add_row_number(fail_first_attempt(spark.range(1000)), ["id"], "number")
    )
    assert_rows(numbered_df, [(index, index + 1) for index in range(1000)])


def test_write_replaces_whole_table_under_dynamic_partition_overwrite(spark, tmp_path):
    with override_spark_conf(
        spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}
    ):
        for partition in ("old", "new"):
            df = spark.range(1).selectExpr("id", f"'{partition}' as part")
            stored_table = write_table(df, str(tmp_path), partition_by=["part"])
    assert_rows(stored_table.rows, [(0, "new")])


def test_partitioned_write_uses_concurrent_writers_instead_of_sorting(
    spark, tmp_path, monkeypatch
):
    conf_key = "spark.sql.maxConcurrentOutputFileWriters"
    original_parquet = DataFrameWriter.parquet
    writer_limits = []

    def spy_parquet(writer, path):
        writer_limits.append(int(spark.conf.get(conf_key)))
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    df = spark.range(30).selectExpr("id", "id % 3 as part")
    original_conf = spark.conf.getAll
    assert_rows(write_table(df, str(tmp_path), partition_by=["part"]).rows, df)
    assert writer_limits[0] > 3 and spark.conf.getAll == original_conf
