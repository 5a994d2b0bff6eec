"""Test helpers for building small input tables and comparing results."""

import csv
import gzip
import io
import json
import math
import pkgutil
import warnings
import zipfile
from collections.abc import Iterable, Mapping, Sequence
from contextlib import contextmanager
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

import quarterbook
from quarterbook.schemas import TABLE_SCHEMAS

_SPARK_TYPES = {"varchar": "string", "integer": "int"}


def add_file(folder: Path, table: str, rows: Sequence[tuple]) -> None:
    """Add one Parquet file to an input table."""
    schema = to_arrow_schema(TABLE_SCHEMAS[table])
    directory = Path(folder, f"{table}.parquet")
    directory.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    path = directory / f"part-{len(list(directory.iterdir())):03}.parquet"
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_tables(
    folder: Path, tables: Mapping[str, Sequence[tuple]], files: int = 1
) -> str:
    for table, rows in tables.items():
        for part in range(files):
            add_file(folder, table, rows[part::files])
    return str(folder)


def read_table_rows(folder: str, table: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(f"{folder}/{table}.parquet").to_pylist()
    ]


def make_zip(
    members: Iterable[tuple[str, bytes]], method: int = zipfile.ZIP_DEFLATED
) -> bytes:
    buffer = io.BytesIO()
    with warnings.catch_warnings(action="ignore"), zipfile.ZipFile(
        buffer, "w", method
    ) as archive:
        for path, data in members:
            archive.writestr(path, data)
    return buffer.getvalue()


def make_tax_id(number: int) -> str:
    """Return a synthetic tax ID (CNPJ) with valid check digits."""
    digits = [int(digit) for digit in f"{number:08}0001"]
    for _ in range(2):
        remainder = (
            sum(digit * (2 + i % 8) for i, digit in enumerate(reversed(digits))) % 11
        )
        digits.append(0 if remainder < 2 else 11 - remainder)
    return "".join(map(str, digits))


@contextmanager
def override_spark_conf(spark, values: Mapping[str, str]):
    original_values = {name: spark.conf.get(name) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(name, value)


def largest_task_share(df: DataFrame) -> float:
    """Measure skew as the fraction of rows in the largest output partition of ``df``."""
    counts = [
        count for _, count in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(counts) / sum(counts)


def read_exported_rows(folder: Path) -> list[dict[str, str]]:
    """Read the rows of an exported CSV directory in file order, without using Spark."""
    rows = []
    for part_file in sorted(Path(folder).glob("part-*")):
        opener = gzip.open if part_file.suffix == ".gz" else open
        with opener(part_file, "rt", encoding="utf-8", newline="") as csv_file:
            rows += csv.DictReader(csv_file, delimiter=";")
    return rows


def read_json_records(folder: Path) -> list[dict]:
    part_files = sorted(Path(folder).glob("part-*"))
    return [
        json.loads(line)
        for part_file in part_files
        for line in part_file.read_bytes().splitlines()
    ]


def read_stage_report(folder: Path, stage: str) -> dict:
    return json.loads(Path(folder, "reports", f"{stage}.json").read_text())


def _sort_key(row: tuple):
    exact_values = [
        repr(Decimal(value).normalize() if isinstance(value, int | Decimal) else value)
        for value in row
        if not isinstance(value, float)
    ]
    return exact_values, [value for value in row if isinstance(value, float)]


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-11, abs_tol=1e-9)
    return actual == expected


def assert_rows(actual: DataFrame, expected: DataFrame | Iterable[Sequence]) -> None:
    """Assert that rows match in any order, including duplicates, with a tolerance for doubles."""
    if isinstance(expected, DataFrame):
        expected = expected.collect()
    actual_rows, expected_rows = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual.collect(), expected)
    )
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"{left} != {right}"
    assert len(actual_rows) == len(expected_rows)


def _to_spark_type(dtype) -> str:
    if dtype.id == "list":
        return f"array<{_to_spark_type(dtype.children[0][1])}>"
    if dtype.id == "struct":
        return f"struct<{','.join(f'{name}:{_to_spark_type(field_type)}' for name, field_type in dtype.children)}>"
    return _SPARK_TYPES.get(dtype.id, str(dtype).lower())


def _to_spark_value(value):
    if isinstance(value, list):
        return list(map(_to_spark_value, value))
    return Row(**value) if isinstance(value, dict) else value


def query_duckdb(data_dir: str, sql: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run ``sql`` in DuckDB over the tables in ``data_dir`` and return the columns and rows."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {name} AS FROM read_parquet('{files}')"
                )
        result = connection.execute(sql)
        columns = [
            (name, _to_spark_type(dtype)) for name, dtype, *_ in result.description
        ]
        return columns, [tuple(map(_to_spark_value, row)) for row in result.fetchall()]


def assert_matches_sql(actual: DataFrame, data_dir: str, sql: str) -> None:
    columns, rows = query_duckdb(data_dir, sql)
    assert actual.dtypes == columns
    assert_rows(actual, rows)
