"""Read delimited files of unknown encoding, delimiter and header, standalone or in ZIP archives.

Spark's CSV reader applies one dialect and one column order to all its files. Here every record
carries its own file's header, so heterogeneous files can be read in a single scan.
"""

from collections.abc import Mapping, Sequence
from functools import partial
from os import PathLike

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from quarterbook.core import storage
from quarterbook.core.files import list_files
from quarterbook.core.sizing import get_shuffle_partitions, estimate_compute_tasks
from quarterbook.schemas import TABLE_SCHEMAS
from quarterbook.sources import blocks, zip_parts
from quarterbook.sources.blocks import BLANK_LINES, CELL, LINE_END, OK, QUOTED_TEXT
from quarterbook.sources.tables import read_table_at, table_path

Paths = str | Sequence[str]

_RECORD_PATTERN = rf"\G{BLANK_LINES}({CELL}(?:;{CELL})*+){LINE_END}"
_CELL_PATTERN = rf"\G({CELL});"
_PLAIN_RECORD_PATTERN = r'\A[^"]*+(?:"[^";]*+"[^"]*+)*+\z'
_QUOTED_CELL_PATTERN = rf'(?s)\A"({QUOTED_TEXT})"(.*)'
_EMPTY_CELLS = ("", '""')


def listing_to_table(listing_df: DataFrame, table: str) -> DataFrame:
    """Rename a file listing's columns to match ``table``, with ``path`` in place of the content."""
    return listing_df.select("name", "arrived_at", "path").toDF(
        *TABLE_SCHEMAS[table].names[:2], "path"
    )


def read_files(
    spark: SparkSession,
    data_dir: str,
    table: str,
    paths: Paths | None,
    suffix: str = "",
) -> DataFrame:
    """Read the raw file ``table``, or ``paths`` if given: an equivalent table, files or folders.

    Files outside a table are only listed here. Each is opened by the task that processes it,
    regardless of its size.
    """
    if paths is None or isinstance(paths, str | PathLike):
        paths = [paths or table_path(data_dir, table)]
    paths = list(map(str, paths))
    if len(paths) == 1 and storage.is_parquet_table(spark, *paths):
        return read_table_at(spark, *paths, table)
    return listing_to_table(list_files(spark, paths, suffix), table)


def select_file_columns(df: DataFrame, table: str) -> DataFrame:
    """Project ``read_files`` output to ``name``, ``arrived_at``, and ``content`` or ``path``."""
    name_col, arrived_at_col, content_col = TABLE_SCHEMAS[table].names
    source_col = (
        F.col(content_col).alias("content") if content_col in df.columns else "path"
    )
    return df.select(
        F.col(name_col).alias("name"),
        F.col(arrived_at_col).alias("arrived_at"),
        source_col,
    )


def _extract_matches(text: Column, pattern: str) -> Column:
    row_pattern = F.when(F.col("delimiter") == ";", pattern).otherwise(
        pattern.replace(";", ",")
    )
    return F.regexp_extract_all(text, row_pattern, 1)


def _split_raw_cells(record_col: str) -> Column:
    """Split a record into raw cells, preserving quotes.

    Most records have no quoted delimiter and use a plain split; the rest need the cell regex.
    """
    text = F.col(record_col)
    delimiter = F.col("delimiter")
    is_plain = F.when(delimiter == ";", text.rlike(_PLAIN_RECORD_PATTERN)).otherwise(
        text.rlike(_PLAIN_RECORD_PATTERN.replace(";", ","))
    )
    regex_cells = _extract_matches(F.concat(text, delimiter), _CELL_PATTERN)
    return F.when(~text.contains('"') | is_plain, F.split(text, delimiter)).otherwise(
        regex_cells
    )


def _unquote_cell(cell: Column) -> Column:
    """Unquote a raw cell, returning null if it is empty."""
    inner_text = F.substr(cell, F.lit(2), F.length(cell) - 2)
    quoted, suffix = (
        F.regexp_extract(cell, _QUOTED_CELL_PATTERN, group) for group in (1, 2)
    )
    return (
        F.when(cell.isin(*_EMPTY_CELLS), F.lit(None))
        .when(~cell.startswith('"'), cell)
        .when(~inner_text.contains('"'), inner_text)
        .otherwise(F.concat(F.replace(quoted, F.lit('""'), F.lit('"')), suffix))
    )


def with_cells(records_df: DataFrame, indexes: Mapping[str, Column]) -> DataFrame:
    """Add a column to ``split_records`` output for each name in ``indexes``.

    Each column holds the first non-empty cell among that name's candidate indexes, unquoted.
    """

    def first_non_empty(acc: Column, index: Column) -> Column:
        return F.when(~acc.isin(*_EMPTY_CELLS), acc).otherwise(
            F.get("written_cells", index)
        )

    raw_cells = {
        name: F.aggregate(candidates, F.lit(""), first_non_empty)
        for name, candidates in indexes.items()
    }
    return records_df.withColumns(raw_cells).withColumns(
        {name: _unquote_cell(F.col(name)) for name in indexes}
    )


def parse_all_cells() -> Column:
    """Unquote all cells of a ``split_records`` row, padding with nulls to the header's length."""
    return F.zip_with("header", "written_cells", lambda _, cell: _unquote_cell(cell))


def _get_partition_count(files_df: DataFrame) -> int:
    """Estimate a partition count from the input size.

    The planner sizes a listing by its file names rather than their contents, so listings get at
    least the shuffle partition count.
    """
    estimate = estimate_compute_tasks(files_df, bytes_per_task=16 << 20)
    return (
        max(estimate, get_shuffle_partitions(files_df))
        if "path" in files_df.columns
        else estimate
    )


def _blocks(
    files_df: DataFrame, zipped: bool, with_text: bool, block_bytes: int
) -> DataFrame:
    sources_df = (
        files_df.repartition(_get_partition_count(files_df), "name")
        if "path" in files_df.columns
        else files_df
    )
    if zipped:
        split_archives = partial(zip_parts.split_archives, part_bytes=block_bytes)
        schema = from_arrow_schema(zip_parts.PART_SCHEMA, prefer_timestamp_ntz=True)
        sources_df = sources_df.mapInArrow(split_archives, schema).repartition(
            _get_partition_count(files_df), "name", "start"
        )
    split_files = partial(
        blocks.split_into_blocks, with_text=with_text, block_bytes=block_bytes
    )
    return sources_df.mapInArrow(
        split_files, from_arrow_schema(blocks.BLOCK_SCHEMA, prefer_timestamp_ntz=True)
    )


def _parse_header() -> Column:
    return F.transform(_split_raw_cells("header_line"), _unquote_cell)


def describe_files(files_df: DataFrame, zipped: bool = False) -> DataFrame:
    """Return each file's ``status``, dialect, ``header``, ``record_count`` and SHA-256 ``digest``.

    ``files_df`` must have the columns returned by ``select_file_columns``.
    """
    metadata_df = _blocks(files_df, zipped, False, blocks.BLOCK_BYTES)
    return metadata_df.withColumn("header", _parse_header()).drop(
        "header_line", "first_record_no", "text"
    )


def read_blocks(
    files_df: DataFrame, zipped: bool = False, block_bytes: int = blocks.BLOCK_BYTES
) -> DataFrame:
    """Read blocks of complete records with their file's ``header``, evenly partitioned.

    Repartitioning by block lets even a single large file be parsed in parallel. An unreadable file
    or one with no records produces a single row with null text.
    """
    blocks_df = _blocks(files_df, zipped, True, block_bytes)
    repartitioned_df = blocks_df.repartition(
        _get_partition_count(files_df), "name", "member_path", "first_record_no"
    )
    return repartitioned_df.withColumn("header", _parse_header())


def split_records(blocks_df: DataFrame) -> DataFrame:
    """Explode ``read_blocks`` output to one row per record, with ``record_no`` and raw cells.

    Read ``written_cells`` through ``with_cells`` or ``parse_all_cells``, so that only the required
    cells are unquoted. A file whose ``status`` is not ok produces a single row with record number 0
    and no cells.
    """
    is_ok = F.col("status") == OK
    records = _extract_matches(F.when(is_ok, F.col("text")), _RECORD_PATTERN)
    return (
        blocks_df.where(~is_ok | F.col("text").isNotNull())
        .select("*", F.posexplode_outer(records).alias("index", "record"))
        .withColumns(
            {
                "record_no": F.expr("coalesce(first_record_no + index, 0)"),
                "written_cells": _split_raw_cells("record"),
            }
        )
        .drop("index", "record", "first_record_no", "text", "header_line")
    )


def read_raw_records(files_df: DataFrame, zipped: bool = False) -> DataFrame:
    """Read every raw record in ``files_df``, plus one ``error`` row per unreadable file."""
    error = F.nullif("status", F.lit(OK)).alias("error")
    records_df = split_records(read_blocks(files_df, zipped)).withColumn(
        "cells", parse_all_cells()
    )
    return records_df.select(
        "name", "member_path", "record_no", "header", "cells", error
    )


def scan_delimited(files_df: DataFrame) -> DataFrame:
    """Run ``read_raw_records`` on standalone files, identifying each by ``file_name``."""
    return (
        read_raw_records(files_df)
        .withColumnRenamed("name", "file_name")
        .drop("member_path")
    )
