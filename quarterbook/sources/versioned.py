"""Versioned tables with atomic commits, so an interrupted job never leaves a partial update.

Each version is a Parquet folder ``version=N`` and is committed only once Spark has written its
``_SUCCESS`` marker. Rewriting a version overwrites it, which makes micro-batch retries and restarts
idempotent. Earlier versions are never modified; retention is left to the storage layer.
"""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quarterbook.core import storage
from quarterbook.core.ordering import dedup_keep_first
from quarterbook.core.sizing import scale_shuffle_partitions
from quarterbook.sources.tables import WriteResult, write_table


class VersionedTable:
    """Numbered table versions under one path, which can be read individually or as a union."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType | str):
        self.spark, self.path = spark, path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def versions(self) -> list[int]:
        """Return the committed version numbers in ascending order."""
        markers = storage.glob_paths(self.spark, f"{self.path}/version=*/_SUCCESS")
        return sorted(
            int(re.search(r"(\d+)/_SUCCESS$", marker)[1]) for marker in markers
        )

    def next_version(self) -> int:
        return max(self.versions(), default=0) + 1

    def write(self, df: DataFrame, version: int) -> WriteResult:
        return write_table(df.select(*self.schema.names), self._folder(version))

    def read(self, versions: Sequence[int] | None = None) -> DataFrame:
        """Read the given versions (all committed ones by default) with a ``version`` column."""
        versions = self.versions() if versions is None else versions
        schema = StructType(list(self.schema)).add("version", "long")
        if not versions:
            return self.spark.createDataFrame([], schema).limit(0)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return scale_shuffle_partitions(reader.parquet(*map(self._folder, versions)))

    def latest(self) -> DataFrame:
        """Read the latest committed version, for tables where each version is a full snapshot."""
        return self.read(self.versions()[-1:]).drop("version")

    def _folder(self, version: int) -> str:
        return f"{self.path}/version={version}"


class KeyedTable(VersionedTable):
    """A merge-on-read table with one row per key, where each version is a delta of changed rows.

    Writing a version neither reads nor lists earlier ones. ``compact`` periodically merges the
    deltas into a snapshot to limit the number of versions a reader has to scan.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str],
    ):
        super().__init__(spark, path, schema)
        self.keys = list(keys)
        self._snapshots = VersionedTable(spark, f"{path}/snapshots", schema)

    def current(self) -> DataFrame:
        """Return the latest row for each key."""
        return self._folded(*self._needed())

    def compact(self, max_steps: int = 16) -> None:
        """Write a full snapshot if more than ``max_steps`` deltas follow the latest one."""
        snapshot_versions, delta_versions = self._needed()
        if len(delta_versions) > max_steps:
            self._snapshots.write(
                self._folded(snapshot_versions, delta_versions), delta_versions[-1]
            )

    def _needed(self) -> tuple[list[int], list[int]]:
        """Return the latest snapshot version, if any, and the delta versions written after it."""
        snapshot_versions = self._snapshots.versions()[-1:]
        return snapshot_versions, [
            v for v in self.versions() if v > max(snapshot_versions, default=-1)
        ]

    def _folded(
        self, snapshot_versions: list[int], delta_versions: list[int]
    ) -> DataFrame:
        df = self._snapshots.read(snapshot_versions).union(self.read(delta_versions))
        if len(snapshot_versions + delta_versions) > 1:
            latest_first_df = df.withColumn("version", -F.col("version"))
            df = dedup_keep_first(latest_first_df, self.keys, ["version"])
        return df.drop("version")
