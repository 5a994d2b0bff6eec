"""Streaming jobs over consolidated expense lines."""

from pyspark.sql import DataFrame, SparkSession

from quarterbook.core import storage
from quarterbook.operators import summary
from quarterbook.operators.consolidation import to_consolidated_schema
from quarterbook.operators.enrichment import ENRICHMENT_COLUMNS, enrich
from quarterbook.operators.validation import (
    REASON_COLUMN,
    filter_rejected_rows,
    filter_valid_rows,
    validate,
)
from quarterbook.plans.outputs import resolve_output_folder
from quarterbook.sources.registry_files import read_registry
from quarterbook.sources.versioned import VersionedTable
from quarterbook.streaming.arrivals import (
    run_foreach_batch,
    upsert_streaming_aggregate,
    read_table_stream,
)
from quarterbook.streaming.state import use_large_state_settings


def _read_validated_stream(
    spark: SparkSession, data_dir: str, files_per_batch: int | None
) -> DataFrame:
    lines_df = read_table_stream(spark, data_dir, "consolidated_lines", files_per_batch)
    return validate(to_consolidated_schema(lines_df))


def stream_validate_expenses(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Append valid lines to ``enriched`` and rejected lines, with a reason, to ``quarantine``.

    Applies the same rules as ``validate_expenses`` and ``enrich_expenses``. Each line is written to
    exactly one of the two tables, even across restarts. Returns the union of both tables.
    """
    validated_df = _read_validated_stream(spark, data_dir, files_per_batch)
    registry_df = read_registry(spark, data_dir)
    output_dir = resolve_output_folder(spark, out_dir, "stream_validate_expenses")
    ddl_parts = [
        filter_valid_rows(validated_df).schema.toDDL(),
        *(f"{name} string" for name in ENRICHMENT_COLUMNS),
    ]
    enriched_table = VersionedTable(
        spark, f"{output_dir}/enriched", ", ".join(ddl_parts)
    )
    quarantine_table = VersionedTable(
        spark, f"{output_dir}/quarantine", validated_df.schema
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = storage.materialize(batch_df)
        storage.run_concurrently(
            spark,
            lambda: enriched_table.write(
                enrich(filter_valid_rows(batch_df), registry_df), batch_id
            ),
            lambda: quarantine_table.write(filter_rejected_rows(batch_df), batch_id),
        )

    run_foreach_batch(validated_df, write_batch, output_dir)
    combined_df = enriched_table.read().unionByName(
        quarantine_table.read(), allowMissingColumns=True
    )
    return combined_df.select(
        "record_id", "ValorDespesas", REASON_COLUMN, "Modalidade", "UF"
    )


def stream_expense_summary(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally update ``summary`` by company and state without rereading earlier lines.

    Each group's statistics are derived from three exact running sums, updated by every micro-batch.
    """
    valid_df = filter_valid_rows(
        _read_validated_stream(spark, data_dir, files_per_batch)
    )
    summary_df = summary.build_expense_summary(
        enrich(valid_df, read_registry(spark, data_dir))
    )
    output_dir = resolve_output_folder(spark, out_dir, "stream_expense_summary")
    with use_large_state_settings(spark):
        return upsert_streaming_aggregate(
            summary_df, summary.GROUP_KEYS, output_dir, "summary"
        )
