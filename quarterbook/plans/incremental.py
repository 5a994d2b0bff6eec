"""Incremental, exactly-once loading of newly landed archives into a persisted ledger."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterbook.core import storage
from quarterbook.functions.money import sum_where
from quarterbook.operators import ingest
from quarterbook.plans.outputs import resolve_output_folder, write_stage_metrics
from quarterbook.schemas import INGESTED_SCHEMA
from quarterbook.sources.archives import filter_archives_by_name, read_archives
from quarterbook.sources.delimited import Paths
from quarterbook.sources.stage_files import write_csv
from quarterbook.sources.tables import WriteResult
from quarterbook.sources.versioned import VersionedTable


class UncommittedLoad(NamedTuple):
    """A load whose lines are written but not yet visible to readers."""

    version: int
    names: DataFrame
    written: WriteResult


class StoredLedger:
    """Ingested lines plus a commit log of their source archives.

    A load writes its lines, then commits by writing its archive names under the same version.
    Readers see only committed versions. A load interrupted before the commit stays invisible, and
    the next load reuses its version and overwrites it.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        self._ingested = VersionedTable(spark, f"{folder}/ingested", INGESTED_SCHEMA)
        self._handled = VersionedTable(
            spark,
            f"{folder}/handled_archives",
            "archive_name string, loaded_in_run int",
        )

    def load(self, archives: DataFrame, run_no: int | None = None) -> None:
        """Ingest and commit unprocessed archives. Writes nothing if there are none."""
        if pending_load := self.begin(archives):
            self.finish(pending_load, run_no)

    def begin(self, archives: DataFrame) -> UncommittedLoad | None:
        """Extract and write archives not yet in the commit log, including unreadable ones."""
        unprocessed_df = archives.select("archive_name").join(
            self._handled.read(), "archive_name", "anti"
        )
        new_names_df = storage.materialize_unless_empty(unprocessed_df)
        if new_names_df is None:
            return None
        version = self._handled.next_version()
        write_result = self._ingested.write(
            ingest.consolidate_files(filter_archives_by_name(archives, new_names_df)),
            version,
        )
        return UncommittedLoad(version, new_names_df, write_result)

    def finish(self, pending_load: UncommittedLoad, run_no: int | None = None) -> None:
        """Write a load's ingest errors and commit it, tagged with ``run_no`` (default: version)."""
        label = f"load_{pending_load.version}"
        errors_df, get_error_count = storage.observe_count(
            ingest.filter_ingest_errors(pending_load.written.rows)
        )
        write_csv(errors_df, f"{self.folder}/ingest_faults/{label}.csv")
        names_df = pending_load.names.withColumn(
            "loaded_in_run", F.lit(run_no or pending_load.version)
        )
        commit_result = self._handled.write(names_df, pending_load.version)
        line_count = pending_load.written.row_count - get_error_count()
        metrics = {
            "archives": commit_result.row_count,
            "lines": line_count,
            "faults": get_error_count(),
        }
        write_stage_metrics(self.spark, self.folder, label, **metrics)

    def exists(self) -> bool:
        """Return whether any load has been started in this folder."""
        return storage.exists(self.spark, self._ingested.path)

    def lines(self) -> DataFrame:
        """Return the expense lines of all committed loads."""
        return ingest.filter_ingested_lines(
            self._ingested.read(self._handled.versions())
        )

    def faults(self) -> DataFrame:
        """Return the error rows for unreadable archives and members."""
        return ingest.filter_ingest_errors(
            self._ingested.read(self._handled.versions())
        )

    def archives(self) -> DataFrame:
        """Return each processed archive with its run number, line count and total amount."""
        totals_df = (
            self.lines()
            .groupBy("archive_name")
            .agg(
                F.count("*").alias("line_count"),
                sum_where("vl_saldo_final").alias("total"),
            )
        )
        processed_df = self._handled.read().drop("version")
        return processed_df.join(totals_df, "archive_name", "left").fillna(
            {"line_count": 0, "total": 0}
        )


def load_new_archives(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    archives_path: Paths | None = None,
) -> DataFrame:
    """Append newly landed archives to the ledger in ``out_dir`` and return all processed archives.

    Archives are identified by name and never reprocessed. This includes unreadable ones, which are
    listed under ``ingest_faults``. An interrupted run can be retried without losing or duplicating
    lines. Pass the folder to consolidation as ``ledger_path``.
    """
    ledger = StoredLedger(
        spark, resolve_output_folder(spark, out_dir, "load_new_archives")
    )
    ledger.load(read_archives(spark, data_dir, archives_path))
    return ledger.archives()
