"""Data quality jobs for consolidated lines and the quarantine table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterbook.core import storage
from quarterbook.core.columns import get_source_order_columns
from quarterbook.operators import consolidation, validation
from quarterbook.plans.inputs import read_consolidated
from quarterbook.plans.outputs import (
    resolve_output_folder,
    read_stage_metrics,
    write_stage_metrics,
)
from quarterbook.plans.stages import write_validation_outputs
from quarterbook.sources.registry_files import read_registry
from quarterbook.sources.tables import read_table, table_path, write_table

# In-progress marker, written before a replay modifies the valid and rejected tables.
_UNFINISHED_METRICS = {"status": "unfinished"}


def check_tax_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each consolidated line's tax id has correct check digits.

    Punctuation is ignored, but an id that has lost a leading zero is invalid. The id itself is not
    modified.
    """
    consolidated_df = read_table(spark, data_dir, "consolidated_lines")
    return validation.check_tax_ids(consolidated_df.select("record_id", "cnpj"))


def canonical_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign one canonical legal name per tax id, so grouping by name does not split a company.

    Appended runs may each have chosen a different name. The name on the id's first line is used,
    unless that name or the id is missing. ``was_renamed`` flags the lines that changed.
    """
    consolidated_df = read_table(spark, data_dir, "consolidated_lines")
    return consolidation.canonical_names(
        consolidated_df.select("record_id", "cnpj", "razao_social")
    )


def rejection_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failures per tax id and rule, including those masked by a higher-priority rule.

    The quarantine records one reason per line, so fixing it may only reveal the next failure. Only
    tax ids with at least one rejected line are included.
    """
    return validation.rejection_report(read_consolidated(spark, data_dir))


def audit_sample(spark: SparkSession, data_dir: str, size: int = 20) -> DataFrame:
    """Draw a deterministic audit sample, stratified by validation result and reporting quarter.

    Each stratum contributes up to ``size`` lines, so rare results are covered too. ``weight`` is
    the number of lines that a sampled line represents.
    """
    return validation.audit_sample(
        validation.validate(read_consolidated(spark, data_dir)), size
    )


def _load_valid_and_repaired(
    spark: SparkSession, data_dir: str, folder: str, registry_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the valid lines and the repaired, revalidated quarantine lines, both persisted."""
    valid_path, rejected_path, replayed_path = (
        table_path(folder, name) for name in ("valid", "rejected", "replayed")
    )
    has_valid, has_quarantine = (
        storage.is_complete(spark, p) for p in (valid_path, rejected_path)
    )
    if (
        has_valid
        and not has_quarantine
        and read_stage_metrics(spark, folder, "replay") == _UNFINISHED_METRICS
    ):
        return spark.read.parquet(valid_path), spark.read.parquet(replayed_path)
    if has_valid and has_quarantine:
        valid_df = spark.read.parquet(valid_path)
        rejected_df = spark.read.parquet(rejected_path)
    else:
        valid_df, rejected_df = write_validation_outputs(
            read_consolidated(spark, data_dir), folder
        )
    return (
        valid_df,
        write_table(
            validation.repair_rejected(rejected_df, registry_df), replayed_path
        ).rows,
    )


def replay_quarantine(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    registry_path: str | None = None,
) -> DataFrame:
    """Repair the quarantined lines in ``out_dir`` and move those that now pass to the valid table.

    Runs validation first if its outputs are missing. Revalidation results are written to
    ``replayed`` before either output changes, and lines already in the valid table are not appended
    again. The job is therefore idempotent and safe to retry after an interruption.
    """
    registry_df = read_registry(spark, data_dir, registry_path)
    folder = resolve_output_folder(spark, out_dir, "replay_quarantine")
    valid_df, repaired_df = _load_valid_and_repaired(
        spark, data_dir, folder, registry_df
    )
    write_stage_metrics(spark, folder, "replay", **_UNFINISHED_METRICS)
    newly_valid_df, get_newly_valid_count = storage.observe_count(
        validation.filter_newly_valid(repaired_df, valid_df)
    )
    newly_valid_df.write.mode("append").parquet(table_path(folder, "valid"))
    still_rejected_df = validation.filter_rejected_rows(repaired_df).drop("old_reason")
    quarantine_result = write_table(still_rejected_df, table_path(folder, "rejected"))
    write_stage_metrics(
        spark,
        folder,
        "replay",
        released=get_newly_valid_count(),
        still_rejected=quarantine_result.row_count,
    )
    return repaired_df.select(
        *get_source_order_columns(repaired_df),
        "CNPJ",
        "RazaoSocial",
        "ValorDespesas",
        "old_reason",
        F.col(validation.REASON_COLUMN).alias("new_reason"),
    )
