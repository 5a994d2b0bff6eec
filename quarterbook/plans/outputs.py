"""Helpers for job output folders and stage metrics."""

import json
import logging

from pyspark.sql import SparkSession

from quarterbook.core import storage

log = logging.getLogger("quarterbook")


def resolve_output_folder(
    spark: SparkSession, out_dir: str | None, job_name: str
) -> str:
    """Return ``out_dir`` if given, otherwise a new folder in shared storage."""
    folder = (
        str(out_dir).rstrip("/") if out_dir else storage.new_work_dir(spark, job_name)
    )
    log.info("%s writes to %s", job_name, folder)
    return folder


def write_stage_metrics(
    spark: SparkSession, folder: str, stage: str, **metrics: int | str
) -> None:
    """Log a stage's metrics and write them as JSON alongside its output."""
    log.info(
        "%s: %s", stage, ", ".join(f"{name}={value}" for name, value in metrics.items())
    )
    storage.write_text_file(
        spark, f"{folder}/reports/{stage}.json", json.dumps(metrics)
    )


def read_stage_metrics(
    spark: SparkSession, folder: str, stage: str
) -> dict[str, int | str] | None:
    """Return the metrics last written by ``write_stage_metrics`` for a stage, or None."""
    metrics_json = storage.read_text_file(spark, f"{folder}/reports/{stage}.json")
    return json.loads(metrics_json) if metrics_json else None
