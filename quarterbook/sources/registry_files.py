"""Read operator registry downloads, whose header names vary between downloads."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterbook.core import storage
from quarterbook.core.columns import (
    Aliases,
    MissingColumnError,
    conform_schema,
    filter_no_pushdown,
)
from quarterbook.core.ordering import add_row_number
from quarterbook.functions.text import normalize_header_cell
from quarterbook.schemas import TABLE_SCHEMAS
from quarterbook.sources import delimited
from quarterbook.sources.blocks import OK
from quarterbook.sources.delimited import Paths, select_file_columns
from quarterbook.sources.tables import read_table_at, table_path

DOWNLOADS_TABLE = "registry_files"
REJECTED = "rejected"

# Header aliases for each registry column, in priority order. The first one present is used.
REGISTRY_HEADERS = {
    "reg_ans": (
        "REGISTRO_OPERADORA",
        "REGISTRO_ANS",
        "CD_OPERADORA",
        "REG_ANS",
        "REGISTRO ANS",
    ),
    "cnpj": ("CNPJ",),
    "razao_social": ("RAZAO_SOCIAL",),
    "modalidade": ("MODALIDADE",),
    "uf": ("UF",),
}

# A registry used for lookups may also use the enriched file's name for the registration column.
LOOKUP_HEADERS = REGISTRY_HEADERS | {
    "reg_ans": (*REGISTRY_HEADERS["reg_ans"], "REGISTROANS")
}

# If RAZAO_SOCIAL is missing, the legal name comes from the first column whose header contains this.
NAME_HINT = "SOCIAL"


def read_downloads(
    spark: SparkSession, data_dir: str, paths: Paths | None = None
) -> DataFrame:
    """Read ``registry_files``, or ``paths`` if given: an equivalent table, files or folders."""
    return delimited.read_files(spark, data_dir, DOWNLOADS_TABLE, paths)


def _find_first_index(values: Column, candidates: Sequence[str | bool]) -> Column:
    """Return the zero-based index in ``values`` of the first candidate present, or null."""
    positions = (
        F.nullifzero(F.array_position(values, candidate)) for candidate in candidates
    )
    return F.coalesce(*positions).cast("int") - 1


def scan_registry(
    downloads_df: DataFrame, header_aliases: Aliases = REGISTRY_HEADERS
) -> DataFrame:
    """Parse all downloads into the registry's standard columns, keeping each file's header.

    A file that is unreadable or lacks the registration or tax ID column produces one rejected row.
    """
    header_names = F.col("names")
    positions = {
        name: _find_first_index(header_names, aliases)
        for name, aliases in header_aliases.items()
    }
    fallback_index = _find_first_index(
        F.transform(header_names, lambda name: name.contains(NAME_HINT)), [True]
    )
    positions["razao_social"] = F.coalesce(positions["razao_social"], fallback_index)
    has_required_columns = F.col("reg_ans").isNotNull() & F.col("cnpj").isNotNull()
    is_first_block = F.coalesce("first_record_no", F.lit(1)) == 1
    blocks_df = (
        delimited.read_blocks(select_file_columns(downloads_df, DOWNLOADS_TABLE))
        .withColumn(
            "names",
            F.transform(
                "header",
                lambda cell: normalize_header_cell(F.replace(cell, F.lit('"'))),
            ),
        )
        .withColumns(positions)
        .withColumn("status", F.when(has_required_columns, OK).otherwise(REJECTED))
    )
    indexes = {name: F.array(name) for name in header_aliases}
    records_df = delimited.split_records(
        filter_no_pushdown(blocks_df, has_required_columns | is_first_block)
    )
    return delimited.with_cells(records_df, indexes).select(
        F.col("name").alias("file_name"),
        "record_no",
        "status",
        *header_aliases,
        F.col("arrived_at").alias("fetched_at"),
        "header",
    )


def rejected_files(records_df: DataFrame) -> DataFrame:
    """Return the files rejected by ``scan_registry`` and the columns found in each."""
    return records_df.filter(F.col("status") == REJECTED).select(
        "file_name", F.array_join("header", ", ", "").alias("columns_found")
    )


def read_registry(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Read ``operator_registry``, or ``path`` if given: an equivalent table or raw downloads.

    Raw entries are numbered by file name and record number. A rejected file fails the job, because
    a lookup against an incomplete registry would silently reject valid rows.
    """
    path = path or table_path(data_dir, "operator_registry")
    if storage.is_parquet_table(spark, path):
        return read_table_at(spark, path, "operator_registry")
    records_df = scan_registry(read_downloads(spark, data_dir, path), LOOKUP_HEADERS)
    entries_df = add_row_number(records_df, ["file_name", "record_no"], "entry_id")
    if rejected := rejected_files(entries_df).first():
        raise MissingColumnError(
            f"Registry file {rejected.file_name} is unreadable or lacks a registration or CNPJ "
            f"column; it has: {rejected.columns_found}."
        )
    renamed_df = entries_df.withColumnRenamed("reg_ans", "registro_operadora")
    return storage.materialize(
        conform_schema(renamed_df, TABLE_SCHEMAS["operator_registry"])
    )
