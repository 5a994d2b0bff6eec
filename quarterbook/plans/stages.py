"""Pipeline stages from portal pages to summary, each persisted as a table for the next stage.

Each job in ``expenses`` runs one stage and exports it as text; ``full_run`` chains them all. Row
counts are collected during the write, so reporting them needs no extra pass over the data.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterbook.core import storage
from quarterbook.operators import consolidation, enrichment, ingest, portals, validation
from quarterbook.operators.summary import sort_summary
from quarterbook.plans.outputs import log, write_stage_metrics
from quarterbook.sources.blocks import OK
from quarterbook.sources.stage_files import export_csv, write_csv
from quarterbook.sources.tables import table_path, write_table
from quarterbook.sources.warehouse import write_valid_and_rejected


class ValidationOutputs(NamedTuple):
    """The valid and rejected rows written by the validation stage."""

    valid: DataFrame
    rejected: DataFrame


def write_archive_selection(
    pages: DataFrame, landed: DataFrame, folder: str, n: int = 3
) -> DataFrame:
    """Choose each portal's ``n`` latest archives, and list those not landed in ``to_fetch.csv``."""
    selected = storage.materialize(portals.select_latest_archives(pages, landed, n))
    write_csv(
        selected.filter("not already_landed").drop("already_landed"),
        f"{folder}/to_fetch.csv",
    )
    return selected


def store_ingested(archives: DataFrame, folder: str) -> DataFrame:
    """Extract the archives into ``ingested`` and list unreadable files in ``ingest_faults.csv``."""
    ingested, get_error_count = storage.observe_count(
        ingest.consolidate_files(archives), F.col("status") != OK
    )
    written = write_table(ingested, table_path(folder, "ingested"))
    error_count = get_error_count()
    errors_path = f"{folder}/ingest_faults.csv"
    write_csv(ingest.filter_ingest_errors(written.rows), errors_path)
    if error_count:
        log.warning(
            "%d archives or members are unreadable; see %s", error_count, errors_path
        )
    write_stage_metrics(
        archives.sparkSession,
        folder,
        "ingest",
        lines=written.row_count - error_count,
        faults=error_count,
    )
    return ingest.filter_ingested_lines(written.rows)


def store_consolidated(
    ledger: DataFrame, registry: DataFrame, folder: str
) -> DataFrame:
    """Write the expense lines, with operator identity and period, to ``consolidated``.

    Row counts are recorded before and after zero amounts are dropped.
    """
    identified, get_identified_count = storage.observe_count(
        consolidation.build_identified_expenses(ledger, registry)
    )
    cleaned = consolidation.clean_expenses(identified)
    written = write_table(cleaned, table_path(folder, "consolidated"))
    counts = {
        "before_cleaning": get_identified_count(),
        "after_cleaning": written.row_count,
    }
    write_stage_metrics(ledger.sparkSession, folder, "consolidate", **counts)
    return written.rows


def write_validation_outputs(lines: DataFrame, folder: str) -> ValidationOutputs:
    """Validate the lines, write the ``valid`` and ``rejected`` tables, and return both."""
    valid, rejected = write_valid_and_rejected(
        validation.validate(lines),
        table_path(folder, "valid"),
        table_path(folder, "rejected"),
    )
    counts = {"valid": valid.row_count, "rejected": rejected.row_count}
    write_stage_metrics(
        lines.sparkSession, folder, "validate", loaded=sum(counts.values()), **counts
    )
    return ValidationOutputs(valid.rows, rejected.rows)


def store_enriched(valid: DataFrame, registry: DataFrame, folder: str) -> DataFrame:
    """Write the lines with their registry attributes to ``enriched`` and record registry counts."""
    written, registry_counts = storage.run_concurrently(
        valid.sparkSession,
        lambda: write_table(
            enrichment.enrich(valid, registry), table_path(folder, "enriched")
        ),
        enrichment.registry_counts(registry).first,
    )
    write_stage_metrics(
        valid.sparkSession,
        folder,
        "enrich",
        lines=written.row_count,
        **registry_counts.asDict(),
    )
    return written.rows


def store_summary(summary: DataFrame, folder: str) -> DataFrame:
    """Rank the summary, write it as a table, and export it in order as plain and compressed CSV."""
    ranked = sort_summary(summary)
    written, _ = storage.run_concurrently(
        summary.sparkSession,
        lambda: write_table(ranked, table_path(folder, "summary")),
        lambda: export_csv(ranked, f"{folder}/summary"),
    )
    write_stage_metrics(
        summary.sparkSession, folder, "summarize", groups=written.row_count
    )
    return ranked
