"""Stage input readers. Each reads ``path`` if given, otherwise a table in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

from quarterbook import schemas
from quarterbook.operators.consolidation import to_consolidated_schema
from quarterbook.operators.validation import filter_valid_rows, validate
from quarterbook.plans.incremental import StoredLedger
from quarterbook.sources.stage_files import read_stage
from quarterbook.sources.tables import read_table


def read_ledger(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Read normalized ingest output from ``path``, defaulting to the raw ``ledger_lines`` table."""
    if not path:
        return read_table(spark, data_dir, "ledger_lines")
    stored_ledger = StoredLedger(spark, path)
    return (
        stored_ledger.lines()
        if stored_ledger.exists()
        else read_stage(spark, path, schemas.NORMALIZED_SCHEMA)
    )


def read_consolidated(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Read consolidation output from ``path``, defaulting to the ``consolidated_lines`` table."""
    if path:
        return read_stage(spark, path, schemas.CONSOLIDATED_SCHEMA)
    return to_consolidated_schema(read_table(spark, data_dir, "consolidated_lines"))


def read_valid(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Read valid lines from ``path``, defaulting to the valid rows of ``consolidated_lines``."""
    if path:
        return read_stage(spark, path, schemas.VALID_SCHEMA)
    return filter_valid_rows(validate(read_consolidated(spark, data_dir)))
