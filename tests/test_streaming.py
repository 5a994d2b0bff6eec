"""Tests that streams are independent of micro-batch boundaries and recover from mid-batch stops."""

import os
import re
from collections import defaultdict
from pathlib import Path

import pytest
from quarterbook.sources.versioned import KeyedTable
from quarterbook.streaming import landing
from tests import brute_force
from tests.support import assert_rows, read_table_rows

STREAMED_TABLES = {
    "stream_archive_ingest": "filing_archives",
    "stream_registry_upsert": "registry_files",
    "stream_validate_expenses": "consolidated_lines",
    "stream_expense_summary": "consolidated_lines",
    "stream_region_totals": "fact_despesas",
    "stream_latest_balances": "ledger_lines",
    "stream_daily_intake": "ledger_lines",
}


def test_stream_archive_ingest(spark, data_dir, tmp_path):
    archives = read_table_rows(data_dir, "filing_archives")
    lines_by_period = defaultdict(list)
    for (
        archive,
        _,
        _,
        registration,
        _,
        _,
        amount,
        source_file,
    ) in brute_force.compute_ingested_lines(archives):
        matches = (
            re.search(pattern, source_file) for pattern in ("([0-9]{4})", "([0-9])T")
        )
        period = tuple(int(match[1]) if match else 0 for match in matches)
        lines_by_period[period].append((archive, registration, amount or 0))
    expected = []
    for period, lines in lines_by_period.items():
        archive_names, registrations, amounts = zip(*lines)
        operators = set(registrations) - {None}
        expected.append(
            (*period, len(set(archive_names)), len(lines), len(operators), sum(amounts))
        )
    assert_rows(landing.stream_archive_ingest(spark, data_dir, tmp_path), expected)
    expected_errors = [
        (m.archive, m.path)
        for m in brute_force.extract_members(archives)
        if m.status != "ok"
    ]
    errors_df = spark.read.parquet(f"{tmp_path}/ingested.parquet").filter(
        "status != 'ok'"
    )
    assert_rows(errors_df.select("archive_name", "member_path"), expected_errors)


def test_stream_registry_upsert(spark, data_dir):
    downloads = sorted(
        read_table_rows(data_dir, "registry_files"), key=lambda row: (row[1], row[0])
    )
    versions_by_cnpj = defaultdict(dict)
    for (
        file_name,
        _,
        _,
        registration,
        cnpj,
        *attributes,
    ) in brute_force.parse_registry_records(downloads):
        if cnpj is not None:
            versions_by_cnpj[cnpj].setdefault(
                file_name, (cnpj, file_name, registration, *attributes)
            )
    expected = [
        (*list(versions.values())[-1], len(versions))
        for versions in versions_by_cnpj.values()
    ]
    assert_rows(landing.stream_registry_upsert(spark, data_dir), expected)


def test_empty_or_rejected_file_is_recorded_once_across_restarts(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    for name, content in [
        ("_empty.zip", b""),
        ("large.zip", b"A;B\n" + b"12;34\n" * 500_000),
    ]:
        (landing_dir / name).write_bytes(content)
        landing.stream_archive_ingest(
            spark, "", tmp_path / "a", landing_dir=str(landing_dir)
        )
        landing.stream_registry_upsert(
            spark, "", tmp_path / "r", landing_dir=str(landing_dir)
        )
    expected = [("_empty.zip",), ("large.zip",)]
    assert_rows(
        spark.read.parquet(f"{tmp_path}/a/ingested.parquet").select("archive_name"),
        expected,
    )
    assert_rows(
        spark.read.parquet(f"{tmp_path}/r/rejected_files").select("file_name"), expected
    )


def bytes_scanned(spark) -> int:
    """Return the total input bytes read so far by all tasks in the session."""
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    return context.statusStore().executorSummary("driver").totalInputBytes()


def test_keyed_table_reads_only_latest_snapshot_and_later_versions(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "key string, value int", ["key"])
    for version, key in enumerate(["a", None, "b", "a", None]):
        table.write(spark.createDataFrame([(key, version)], table.schema), version)
        table.compact(max_steps=3)
    assert_rows(table.current(), [("a", 3), ("b", 2), (None, 4)])
    input_dirs = (
        Path(file.removeprefix("file:")).parent for file in table.current().inputFiles()
    )
    assert set(input_dirs) == {
        tmp_path / "snapshots" / "version=3",
        tmp_path / "version=4",
    }
