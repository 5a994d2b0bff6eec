"""Standalone jobs for each stage of the expense pipeline.

Each job reads its input table from ``data_dir`` unless a ``*_path`` argument overrides it. The path
may point to the previous stage's output, in table or CSV format.
"""

from pyspark.sql import DataFrame, SparkSession

from quarterbook import schemas
from quarterbook.operators import summary
from quarterbook.plans import stages
from quarterbook.plans.inputs import read_consolidated, read_ledger, read_valid
from quarterbook.plans.outputs import resolve_output_folder
from quarterbook.sources.archives import read_archives
from quarterbook.sources.delimited import Paths
from quarterbook.sources.registry_files import read_registry
from quarterbook.sources.stage_files import export_csv, read_stage, write_csv


def ingest_archives(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    archives_path: Paths | None = None,
) -> DataFrame:
    """Ingest landed ZIP archives into one table of expense lines and write ``ledger.csv``.

    Encoding, delimiter and header are detected per file, and only class 4 accounts are kept.
    Unreadable archives and members are recorded in ``ingest_faults.csv`` and do not fail the job.
    """
    archives = read_archives(spark, data_dir, archives_path)
    folder = resolve_output_folder(spark, out_dir, "ingest_archives")
    ledger_df = stages.store_ingested(archives, folder)
    write_csv(ledger_df, f"{folder}/ledger.csv")
    return ledger_df


def consolidate_expenses(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    ledger_path: str | None = None,
    registry_path: str | None = None,
) -> DataFrame:
    """Add period and company to expense lines, drop zero amounts and write ``consolidated.csv``.

    The ledger identifies a company only by registration number, so tax id and legal name are joined
    from the registry and default to ``N/A``. Each tax id gets one canonical name. Negative and null
    amounts are passed through to validation.
    """
    ledger_df = read_ledger(spark, data_dir, ledger_path)
    registry_df = read_registry(spark, data_dir, registry_path)
    folder = resolve_output_folder(spark, out_dir, "consolidate_expenses")
    consolidated_df = stages.store_consolidated(ledger_df, registry_df, folder).drop(
        "entry_id"
    )
    export_csv(consolidated_df, f"{folder}/consolidated")
    return consolidated_df


def validate_expenses(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    consolidated_path: str | None = None,
    as_text: bool = False,
) -> DataFrame:
    """Split consolidated lines into the valid table and the quarantine table.

    A valid line has a tax id with correct check digits, a positive amount and a legal name. The
    first rule that fails is recorded as the rejection reason. Returns the union of both outputs.

    If ``as_text`` is set, they are also written to ``valid.csv`` and ``rejected.csv``.
    """
    consolidated_df = read_consolidated(spark, data_dir, consolidated_path)
    folder = resolve_output_folder(spark, out_dir, "validate_expenses")
    valid_df, rejected_df = stages.write_validation_outputs(consolidated_df, folder)
    if as_text:
        write_csv(valid_df, f"{folder}/valid.csv")
        write_csv(rejected_df, f"{folder}/rejected.csv")
    return valid_df.unionByName(rejected_df, allowMissingColumns=True)


def enrich_expenses(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    valid_path: str | None = None,
    registry_path: str | None = None,
) -> DataFrame:
    """Add category, registration number and state to valid lines and write ``enriched.csv``.

    Values come from the first registry entry per tax id, so the join neither drops nor duplicates
    rows. An unknown category or state defaults to ``Não Informado``.
    """
    valid_df = read_valid(spark, data_dir, valid_path)
    registry_df = read_registry(spark, data_dir, registry_path)
    folder = resolve_output_folder(spark, out_dir, "enrich_expenses")
    enriched_df = stages.store_enriched(valid_df, registry_df, folder)
    write_csv(enriched_df, f"{folder}/enriched.csv")
    return enriched_df


def summarize_expenses(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    enriched_path: str | None = None,
) -> DataFrame:
    """Aggregate expenses by company name and state and write ``summary.csv``.

    Computes the total, mean and sample standard deviation of line amounts, rounding the last two
    half to even. Rows are ranked by total, descending. A compressed copy is also written.
    """
    if enriched_path:
        summary_df = summary.build_expense_summary(
            read_stage(spark, enriched_path, schemas.ENRICHED_SCHEMA)
        )
    else:
        summary_df = summary.build_summary_from_valid(
            read_valid(spark, data_dir), read_registry(spark, data_dir)
        )
    return stages.store_summary(
        summary_df, resolve_output_folder(spark, out_dir, "summarize_expenses")
    )
