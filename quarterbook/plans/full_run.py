"""End-to-end jobs that run the pipeline from raw input to final report."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterbook.core import storage
from quarterbook.operators import reports, star, validation
from quarterbook.operators.consolidation import consolidate
from quarterbook.operators.ingest import filter_ingested_lines
from quarterbook.operators.summary import build_expense_summary
from quarterbook.plans import stages
from quarterbook.plans.outputs import resolve_output_folder, write_stage_metrics
from quarterbook.sources.archives import filter_archives_by_name, read_archives
from quarterbook.sources.delimited import Paths
from quarterbook.sources.registry_files import read_registry
from quarterbook.sources.stage_files import export_csv, read_stage
from quarterbook.sources.tables import read_table, table_path, write_table
from quarterbook.sources.warehouse import StarSchema, write_star

# Output table of each stage, in execution order.
STAGE_TABLES = {
    "ingest": "ingested",
    "consolidate": "consolidated",
    "validate": "valid",
    "enrich": "enriched",
    "summarize": "summary",
}
STAGES = tuple(STAGE_TABLES)
_PREVIOUS_STAGE = dict(zip(STAGES[1:], STAGES))


def _read_stage_output(spark: SparkSession, folder: str, stage: str) -> DataFrame:
    df = read_stage(spark, table_path(folder, STAGE_TABLES[stage]))
    return filter_ingested_lines(df) if stage == "ingest" else df


def _get_pending_stages(
    last_completed: str | None, only: str | None
) -> tuple[str, ...]:
    """Return the stages to run, given the last stage with up-to-date persisted output."""
    next_index = STAGES.index(last_completed) + 1 if last_completed else 0
    if only is None:
        return STAGES[next_index:] or STAGES
    if only not in STAGES:
        raise ValueError(f"Unknown stage {only!r}; the stages are {', '.join(STAGES)}.")
    if STAGES.index(only) > next_index:
        raise storage.MissingInputError(
            f"Run the stage {STAGES[next_index]} before {only}."
        )
    return (only,)


def archives_to_summary(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    archives_path: Paths | None = None,
    registry_path: str | None = None,
    only: str | None = None,
) -> DataFrame:
    """Run all stages from ZIP archives to the summary, or just the stage named by ``only``.

    The last completed stage is checkpointed in ``out_dir``. An interrupted run resumes from the
    checkpoint; after a complete run, the next one starts from the beginning. Rerunning a stage
    invalidates its downstream stages. Returns the output of the last stage executed.
    """
    folder = resolve_output_folder(spark, out_dir, "archives_to_summary")
    checkpoint_path = f"{folder}/reports/last_finished_stage"
    pending_stages = _get_pending_stages(
        storage.read_text_file(spark, checkpoint_path), only
    )
    needs_registry = "consolidate" in pending_stages or "enrich" in pending_stages
    registry_df = (
        read_registry(spark, data_dir, registry_path) if needs_registry else None
    )
    stage_runners = {
        "ingest": lambda archives: stages.store_ingested(archives, folder),
        "consolidate": lambda ledger_df: stages.store_consolidated(
            ledger_df, registry_df, folder
        ),
        "validate": lambda lines_df: stages.write_validation_outputs(
            lines_df, folder
        ).valid,
        "enrich": lambda valid_df: stages.store_enriched(valid_df, registry_df, folder),
        "summarize": lambda enriched_df: stages.store_summary(
            build_expense_summary(enriched_df), folder
        ),
    }
    if previous_stage := _PREVIOUS_STAGE.get(pending_stages[0]):
        df = _read_stage_output(spark, folder, previous_stage)
    else:
        df = read_archives(spark, data_dir, archives_path)
    storage.write_text_file(spark, checkpoint_path, previous_stage or "")
    for stage in pending_stages:
        df = stage_runners[stage](df)
        storage.write_text_file(spark, checkpoint_path, stage)
    return df


def portals_to_consolidated(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    archives_path: Paths | None = None,
    registry_path: str | None = None,
) -> DataFrame:
    """Ingest the latest archives of each portal and write ``consolidated.csv``.

    Only the selected archives are opened. Those that have not landed are listed in ``to_fetch.csv``
    and unreadable ones in ``ingest_faults.csv``; neither case falls back to an older archive.
    """
    pages_df = read_table(spark, data_dir, "listing_pages")
    archives = read_archives(spark, data_dir, archives_path)
    registry_df = read_registry(spark, data_dir, registry_path)
    folder = resolve_output_folder(spark, out_dir, "portals_to_consolidated")
    with storage.scratch_space(spark):
        names_df = stages.write_archive_selection(
            pages_df, archives, folder
        ).selectExpr("filename as archive_name")
        ledger_df = stages.store_ingested(
            filter_archives_by_name(archives, names_df.distinct()), folder
        )
        consolidated_df = stages.store_consolidated(ledger_df, registry_df, folder)
    export_csv(consolidated_df, f"{folder}/consolidated")
    return consolidated_df


def _load_ledger(
    spark: SparkSession, data_dir: str, folder: str, without_gaps: bool
) -> StarSchema:
    """Load the raw ledger into the star schema and the quarantine table.

    ``without_gaps`` assigns consecutive fact ids, at the cost of a sort.
    """
    ledger_df = read_table(spark, data_dir, "ledger_lines")
    registry_df = read_registry(spark, data_dir)
    with storage.scratch_space(spark):
        lines_df = validation.validate(
            consolidate(ledger_df, registry_df, keep=["cd_conta_contabil"])
        )
        validated_df = storage.materialize(
            lines_df.withColumn("fact_id", F.monotonically_increasing_id())
        )
        valid_df = validation.filter_valid_rows(validated_df)
        rejected_df = validation.filter_rejected_rows(validated_df)
        with_ids_df = (
            star.with_fact_ids(valid_df.drop("RazaoSocial"))
            if without_gaps
            else valid_df
        )
        dim_df = star.build_dim_from_valid(valid_df, registry_df)
        fact_df = star.build_fact(with_ids_df)
        warehouse, quarantine_result = storage.run_concurrently(
            spark,
            lambda: write_star(dim_df, fact_df, folder),
            lambda: write_table(
                rejected_df.drop("fact_id"), table_path(folder, "rejected")
            ),
        )
    write_stage_metrics(spark, folder, "validate", rejected=quarantine_result.row_count)
    return warehouse


def ledger_to_warehouse(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the raw ledger into a warehouse usable by all reports and return its denormalized rows.

    The fact table keeps each line's account code. Fact ids follow source order, so they are stable
    across reloads. Rejected lines are quarantined. Key constraints are checked after the write, and
    any violation fails the job.
    """
    folder = resolve_output_folder(spark, out_dir, "ledger_to_warehouse")
    warehouse = _load_ledger(spark, data_dir, folder, without_gaps=True)
    violations = star.count_key_violations(*warehouse).first().asDict()
    write_stage_metrics(spark, folder, "keys", **violations)
    if any(violations.values()):
        raise ValueError(f"The warehouse in {folder} breaks its keys: {violations}.")
    fact_df, dim_df = warehouse
    return star.denormalize_fact(fact_df, dim_df).select(
        *fact_df.columns, *dim_df.drop("cnpj").columns
    )


def ledger_to_top_growth(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the top five companies by expense growth, starting from the raw ledger and registry.

    Writes the quarantine table and the star schema, then queries the persisted tables.
    """
    folder = resolve_output_folder(spark, out_dir, "ledger_to_top_growth")
    return reports.top_growth(
        *_load_ledger(spark, data_dir, folder, without_gaps=False)
    )
