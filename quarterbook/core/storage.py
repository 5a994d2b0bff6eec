"""Shared storage utilities: path inspection, working directories and lineage truncation.

Paths are resolved through the session's Hadoop file system, so any path Spark can read works here.
Intermediate results are stored under ``spark.checkpoint.dir``, so they survive executor loss.
"""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

# Thread-local property that holds the directory of the innermost active ``scratch_space``.
_SCRATCH_DIR_KEY = "quarterbook.scratch.folder"

# Glob matching Spark output in a table directory: part files, markers and staging directories.
_SPARK_OUTPUT_GLOB = (
    "{part-[0-9]*-*-*-*-*-*,_SUCCESS,.*.crc,_temporary,.spark-staging-*}"
)


class MissingInputError(FileNotFoundError):
    """Raised when a job's input path contains no data."""


class UnsafeOutputError(FileExistsError):
    """Raised when a write would overwrite data other than the job's previous output."""


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as an absolute path with a scheme, so it resolves the same on every node."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.exists(hadoop_path)


def is_directory(spark: SparkSession, path: str) -> bool:
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.isDirectory(hadoop_path)


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether the table at ``path`` has a ``_SUCCESS`` marker."""
    return exists(spark, f"{path}/_SUCCESS")


def require_path(spark: SparkSession, path: str) -> str:
    """Return ``path``, or raise ``MissingInputError`` if it does not exist."""
    if not exists(spark, path):
        raise MissingInputError(
            f"Input not found: {path}. Run the stage that writes it first."
        )
    return path


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    filesystem, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return [
        status.getPath().toString()
        for status in filesystem.globStatus(hadoop_path) or []
    ]


def find_first_data_file(spark: SparkSession, path: str) -> str | None:
    """Return the first non-marker, non-hidden file at or under ``path``, for format detection."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, require_path(spark, path))
    entries = filesystem.listStatusIterator(hadoop_path)
    while entries.hasNext():
        entry = entries.next()
        if entry.getPath().getName().startswith(("_", ".")):
            continue
        candidate = entry.getPath().toString()
        if entry.isFile() or (candidate := find_first_data_file(spark, candidate)):
            return candidate
    return None


def is_parquet_table(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a Parquet table rather than raw files."""
    return path.endswith(".parquet") or (
        find_first_data_file(spark, path) or ""
    ).endswith(".parquet")


def _find_non_spark_entry(spark: SparkSession, path: str) -> str | None:
    """Return an entry at or under ``path`` that is not Spark table output, or None."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    if not filesystem.isDirectory(hadoop_path):
        return path
    escaped = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)
    spark_entries = (
        filesystem.globStatus(
            _resolve_hadoop_path(spark, f"{escaped}/{_SPARK_OUTPUT_GLOB}")[1]
        )
        or []
    )
    entries = filesystem.listStatus(hadoop_path)
    # Compare counts first to avoid fetching file names when the directory has only Spark output.
    if len(entries) == len(spark_entries):
        return None
    spark_paths = {entry.getPath().toString() for entry in spark_entries}
    for candidate in {entry.getPath().toString() for entry in entries} - spark_paths:
        is_partition = "=" in candidate.rpartition("/")[2]
        if non_spark_path := (
            _find_non_spark_entry(spark, candidate) if is_partition else candidate
        ):
            return non_spark_path
    return None


def _is_input_file(df: DataFrame, file_path: str) -> bool:
    """Return whether ``df`` reads ``file_path``. The input file list stays in the JVM."""
    spark = df.sparkSession
    to_hadoop_paths = getattr(
        spark._jvm, "org.apache.hadoop.util.StringUtils"
    ).stringToPath
    input_paths = getattr(spark._jvm, "scala.Predef").genericWrapArray(
        to_hadoop_paths(df._jdf.inputFiles())
    )
    uri = _resolve_hadoop_path(spark, file_path)[1].toUri().toString()
    return input_paths.contains(_resolve_hadoop_path(spark, uri)[1])


def check_safe_to_overwrite(df: DataFrame, path: str) -> str:
    """Return ``path`` if ``df`` can safely overwrite it, otherwise raise ``UnsafeOutputError``.

    Spark deletes the target path before writing, even if it contains unrelated files or the input
    of the write itself.
    """
    spark = df.sparkSession
    if not exists(spark, path):
        return path
    if (existing_file := find_first_data_file(spark, path)) and _is_input_file(
        df, existing_file
    ):
        raise UnsafeOutputError(f"Not replacing {path}: it is also the input.")
    if non_spark_path := _find_non_spark_entry(spark, path):
        raise UnsafeOutputError(
            f"Not replacing {path}: Spark did not write {non_spark_path}."
        )
    return path


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small metadata file without running a Spark job."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = filesystem.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text_file(spark: SparkSession, path: str) -> str | None:
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    if not filesystem.exists(hadoop_path):
        return None
    stream = filesystem.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It may be left unset only in local mode."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if shared_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        shared_dir = tempfile.mkdtemp(prefix="quarterbook-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def new_work_dir(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark).rstrip('/')}/quarterbook/{label}-{uuid.uuid4().hex}"


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[None]:
    """Store tables materialized in the block in a temporary directory that is deleted on exit.

    DataFrames created in the block may depend on those tables, so consume them before it exits.
    """
    sc = spark.sparkContext
    previous_dir = sc.getLocalProperty(_SCRATCH_DIR_KEY)
    scratch_dir = new_work_dir(spark, "scratch/space")
    filesystem, hadoop_path = _resolve_hadoop_path(spark, scratch_dir)
    filesystem.mkdirs(hadoop_path)
    sc.setLocalProperty(_SCRATCH_DIR_KEY, scratch_dir)
    try:
        yield
    finally:
        sc.setLocalProperty(_SCRATCH_DIR_KEY, previous_dir)
        filesystem.delete(hadoop_path, True)


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage, preserving its partitioning and ordering."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a Parquet table in shared storage and read it back.

    Unlike a checkpoint, this gives the planner accurate size statistics and allows column pruning.
    The table is deleted when the enclosing ``scratch_space`` exits, or else on application exit.
    """
    spark = df.sparkSession
    scratch_dir = spark.sparkContext.getLocalProperty(_SCRATCH_DIR_KEY)
    path = (
        f"{scratch_dir}/{uuid.uuid4().hex}"
        if scratch_dir
        else new_work_dir(spark, "scratch/table")
    )
    df.write.parquet(path)
    if not scratch_dir:
        filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
        filesystem.deleteOnExit(hadoop_path)
    return spark.read.schema(df.schema).parquet(path)


def observe_count(
    df: DataFrame, where: Column | bool = True
) -> tuple[DataFrame, Callable[[], int]]:
    """Return the observed ``df`` and a getter for the number of rows matching ``where``.

    The count is available only after an action has run on the returned DataFrame.
    """
    observation = Observation()
    observed_df = df.observe(observation, F.count_if(F.lit(where)).alias("rows"))
    return observed_df, lambda: observation.get["rows"]


def materialize_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize ``df`` and return it with the number of rows written."""
    observed_df, get_row_count = observe_count(df)
    return materialize(observed_df), get_row_count()


def materialize_unless_empty(df: DataFrame) -> DataFrame | None:
    materialized_df, row_count = materialize_with_count(df)
    return materialized_df if row_count else None


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
