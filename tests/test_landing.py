"""Tests for reading archives and registry files. All corrupt and edge-case files are synthetic."""

import io
import random
import tracemalloc
import zipfile
from collections import defaultdict
from datetime import datetime
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from quarterbook.core.columns import MissingColumnError
from quarterbook.operators.ingest import LEDGER_ALIASES
from quarterbook.plans import expenses, landing
from quarterbook.plans.ledger import normalize_ledger
from quarterbook.sources import archives, blocks, delimited
from quarterbook.sources.registry_files import read_registry
from tests import brute_force
from tests.support import (
    assert_rows,
    read_exported_rows,
    largest_task_share,
    read_stage_report,
    read_table_rows,
    write_tables,
    make_zip,
)

LANDED_AT = datetime(2025, 5, 1)
FILES_SCHEMA = "name string, arrived_at timestamp_ntz, content binary"


@pytest.fixture
def members(data_dir):
    return brute_force.extract_members(read_table_rows(data_dir, "filing_archives"))


def expected_records(parsed, status):
    if parsed is None:
        return [(0, None, None, status)]
    return [
        (record_no, parsed.header, cells, None)
        for record_no, cells in enumerate(parsed.records, 1)
    ]


def test_archive_members(spark, data_dir, members):
    def get_file_metadata(parsed):
        if parsed is None:
            return [None] * 4
        return (
            parsed.encoding,
            parsed.delimiter,
            len(parsed.header),
            len(parsed.records),
        )

    expected = [
        (m.archive, m.path, m.status, *get_file_metadata(m.parsed)) for m in members
    ]
    assert_rows(landing.archive_members(spark, data_dir), expected)


def test_scan_archives(spark, data_dir, members):
    expected = [
        (m.archive, m.path, *row)
        for m in members
        for row in expected_records(m.parsed, m.status)
    ]
    assert_rows(landing.scan_archives(spark, data_dir), expected)


def test_ingest_archives(spark, data_dir, members, tmp_path):
    expected = brute_force.compute_ingested_lines(
        read_table_rows(data_dir, "filing_archives")
    )
    expected_errors = sorted(
        (m.archive, m.path, m.status) for m in members if m.status != "ok"
    )
    assert_rows(expenses.ingest_archives(spark, data_dir, tmp_path), expected)
    assert len(read_exported_rows(tmp_path / "ledger.csv")) == len(expected)
    exported_errors = read_exported_rows(tmp_path / "ingest_faults.csv")
    assert sorted(tuple(row.values()) for row in exported_errors) == expected_errors
    assert read_stage_report(tmp_path, "ingest") == {
        "lines": len(expected),
        "faults": len(expected_errors),
    }


def test_header_drift(spark, data_dir, members):
    target_by_alias = {
        alias: target for target, aliases in LEDGER_ALIASES.items() for alias in aliases
    }
    occurrences_by_name = defaultdict(list)
    for member in members:
        headers = list(filter(None, member.parsed.header)) if member.parsed else []
        targets = [target_by_alias.get(header.strip().upper()) for header in headers]
        for header, target in zip(headers, targets):
            occurrences_by_name[header.strip().upper()].append(
                (member, header, target and targets.count(target) > 1)
            )
    expected = [
        (
            name,
            target_by_alias.get(name),
            len({member[:2] for member, _, _ in occurrences}),
            len({header for _, header, _ in occurrences}),
            len(
                {member[:2] for member, _, has_conflict in occurrences if has_conflict}
            ),
            min(member.landed_at for member, _, _ in occurrences).date(),
            max(member.landed_at for member, _, _ in occurrences).date(),
        )
        for name, occurrences in occurrences_by_name.items()
    ]
    assert_rows(landing.header_drift(spark, data_dir), expected)


def test_header_drift_handles_huge_header_only_file(spark, tmp_path):
    content = b"VALOR;" * 100_000 + b"a" + b" " * 200_000 + b"b"
    write_tables(
        tmp_path,
        {"filing_archives": [("a.zip", LANDED_AT, make_zip([("f.csv", content)]))]},
    )
    drift_df = landing.header_drift(spark, tmp_path).select(
        "target", "member_count", "clash_count"
    )
    assert_rows(drift_df, [("vl_saldo_final", 1, 1), (None, 1, 0)])


def test_duplicate_deliveries(spark, data_dir, members):
    original_by_content, expected = {}, []
    for member in sorted(members, key=lambda m: (m.landed_at, m.archive, m.path)):
        if member.parsed and member.parsed.records:
            original = original_by_content.setdefault(member.content, member)
            if original is not member:
                expected.append(
                    (*member[:2], *original[:2], len(member.parsed.records))
                )
    assert_rows(landing.duplicate_deliveries(spark, data_dir), expected)


def test_scan_delimited(spark, data_dir):
    expected = [
        (name, *row)
        for name, _, content in read_table_rows(data_dir, "registry_files")
        for row in expected_records(brute_force.parse_file(content), "failed")
    ]
    assert_rows(landing.scan_delimited(spark, data_dir), expected)


def test_scan_registry(spark, data_dir, tmp_path):
    expected = brute_force.parse_registry_records(
        read_table_rows(data_dir, "registry_files")
    )
    assert_rows(landing.scan_registry(spark, data_dir, tmp_path), expected)
    rejected_names = {
        row["file_name"] for row in read_exported_rows(tmp_path / "rejected_files.csv")
    }
    assert rejected_names == {row[0] for row in expected if row[2] == "rejected"}


@pytest.mark.parametrize("block_bytes", [1, 7, 1 << 20])
def test_random_input_parses_identically_at_any_block_size(
    spark, monkeypatch, block_bytes
):
    monkeypatch.setattr(blocks, "_HEADER_CHUNK_BYTES", max(block_bytes, 3))
    rng = random.Random(block_bytes)
    tokens = [b"a", b"bc", b" ", b";", b";", b",", b'"', b'""', b'"x"', b"\n", b"\n"]
    tokens += [b"\r\n", b"\r", b"\x00", b"\xc3\xa9", "\u2028\x85😀".encode()]
    headers = [
        b"",
        b"A;B;C;D\n",
        b"\xef\xbb\xbf\nA,B,C\r\n",
        b'"A\n";"\xe9";;\n',
        b'"A","B"\n',
    ]
    contents = [
        rng.choice(headers) + b"".join(rng.choices(tokens, k=rng.randrange(25)))
        for _ in range(4000)
    ]
    files_df = spark.createDataFrame(
        [(str(n), LANDED_AT, c) for n, c in enumerate(contents)], FILES_SCHEMA
    )
    records_df = delimited.split_records(
        delimited.read_blocks(files_df, block_bytes=block_bytes)
    )
    expected = [
        (str(index), *row[:3])
        for index, content in enumerate(contents)
        for row in expected_records(brute_force.parse_file(content), "failed")
    ]
    assert_rows(
        records_df.select("name", "record_no", "header", delimited.parse_all_cells()),
        expected,
    )


def test_huge_field_with_escaped_quotes_is_read_intact(spark):
    content = b'A;B\n1;"' + b'x""\r\n' * 600_000 + b'"\n2;end'
    records_df = delimited.scan_delimited(
        spark.createDataFrame([("f", LANDED_AT, content)], FILES_SCHEMA)
    )
    assert_rows(
        records_df.select("cells"), [(["1", 'x"\r\n' * 600_000],), (["2", "end"],)]
    )


def test_single_large_file_is_parsed_in_parallel(spark, without_broadcasts):
    content = b"A;B\n" + b"".join(
        b"%d;x\n" % record_no for record_no in range(1, 20_001)
    )
    files_df = spark.createDataFrame([("f", LANDED_AT, content)], FILES_SCHEMA)
    records_df = delimited.split_records(
        delimited.read_blocks(files_df, block_bytes=1000)
    )
    partition_sizes = [
        count
        for _, count in records_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 20_000 and max(partition_sizes) < 8000
    assert records_df.filter("record_no != bigint(written_cells[0])").isEmpty()


def test_only_expense_accounts_are_ingested(spark, tmp_path):
    content = b"DATA;CD_CONTA_CONTABIL;VL_SALDO_FINAL;REG_ANS\n"
    content += b";1;100,00;123456\n;41;100,00;023456\n"
    write_tables(
        tmp_path,
        {"filing_archives": [("a.zip", LANDED_AT, make_zip([("x/f.csv", content)]))]},
    )
    expected_row = ("a.zip", "x/f.csv", 2, "023456", "41", None, Decimal(100), "f.csv")
    assert_rows(expenses.ingest_archives(spark, tmp_path), [expected_row])


def write_landing_files(folder, files: list[tuple]) -> str:
    folder.mkdir()
    for name, _, content in files:
        (folder / name).write_bytes(content)
    return str(folder)


def test_landing_directory_matches_table_source(spark, awkward_dir, tmp_path):
    files = read_table_rows(awkward_dir, "filing_archives")
    edge_case_names = "1º T 100% [final]+.Zip", "_b.zip", ".c.zip"
    files += [(name, LANDED_AT, files[0][2]) for name in edge_case_names]
    folder = write_landing_files(
        tmp_path / "landing %20", [*files, ("notes.pdf", LANDED_AT, b"not an archive")]
    )
    data_dir = write_tables(tmp_path, {"filing_archives": files})
    for job in (landing.scan_archives, expenses.ingest_archives):
        assert_rows(job(spark, "unused", archives_path=folder), job(spark, data_dir))
    selected_df = landing.archive_members(
        spark, "unused", [f"{folder}/_b.zip", f"{folder}/1T2024.zip"]
    )
    assert {row.archive_name for row in selected_df.collect()} == {
        "_b.zip",
        "1T2024.zip",
    }


@pytest.mark.parametrize("in_folder", [False, True])
def test_members_of_single_archive_are_extracted_in_parallel(
    spark, tmp_path, monkeypatch, in_folder
):
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 100)
    content = make_zip(
        [(f"{n}.csv", b"A;B\n" + b"%d;x\n" % n * 30) for n in range(60)], method=0
    )
    files = [("a.zip", LANDED_AT, content.replace(b"17;x", b"17;y", 1))]
    folder = write_landing_files(tmp_path / "landing", files) if in_folder else None
    data_dir = write_tables(tmp_path, {"filing_archives": files})
    members_df = archives.describe_members(
        archives.read_archives(spark, data_dir, folder)
    )
    assert largest_task_share(members_df) < 0.5
    expected = [
        (f"{n}.csv", *(("failed", None) if n == 17 else ("ok", 30))) for n in range(60)
    ]
    assert_rows(members_df.select("member_path", "status", "record_count"), expected)


def test_reads_archive_larger_than_spark_value_size_limit(spark, tmp_path):
    with open(tmp_path / "huge.zip", "wb") as file:
        # Seek past the end to create a sparse file, so the padding uses no disk space.
        file.seek(5 << 30)
        with zipfile.ZipFile(file, "w") as archive:
            archive.writestr("f.csv", "A;B\n1;2\n")
    records_df = landing.scan_archives(spark, "unused", archives_path=str(tmp_path))
    assert_rows(records_df.select("cells"), [(["1", "2"],)])


def test_storage_error_raises_instead_of_marking_file_corrupt(spark, tmp_path):
    archives_df = archives.read_archives(
        spark, "", write_landing_files(tmp_path / "in", [("a.zip", LANDED_AT, b"")])
    )
    (tmp_path / "in" / "a.zip").unlink()
    with pytest.raises(PythonException, match="Cannot open"):
        archives.describe_members(archives_df).collect()


@pytest.mark.parametrize("opening", [b'A;B\n1;"', b'"'])
def test_unclosed_quote_is_detected_without_buffering_file(opening):
    content = opening + b"2;3\n" * 2_000_000
    tracemalloc.start()
    try:
        with pytest.raises(ValueError, match="never closed"):
            blocks.FileLayout(lambda: io.BytesIO(content), block_bytes=1 << 14)
        assert tracemalloc.get_traced_memory()[1] < len(content) / 10
    finally:
        tracemalloc.stop()


def test_valid_but_oversized_record_fails_job(spark, monkeypatch):
    monkeypatch.setattr(blocks, "MAX_VALUE_BYTES", 1000)
    files_df = spark.createDataFrame(
        [("big.csv", LANDED_AT, b"A;B\n1;" + b"x" * 5000)], FILES_SCHEMA
    )
    assert_rows(
        delimited.describe_files(files_df).select("status", "record_count"), [("ok", 1)]
    )
    with pytest.raises(PythonException, match="big.csv: a record of about 5,004 bytes"):
        delimited.scan_delimited(files_df).collect()


def test_rejected_multi_block_registry_file_yields_one_row(spark, tmp_path):
    content = b"CODIGO;CNPJ\n" + b"123456;11222333000181\n" * 150_000
    data_dir = write_tables(
        tmp_path, {"registry_files": [("r.csv", LANDED_AT, content)]}
    )
    rejected_row = ("r.csv", 0, "rejected", *[None] * 5)
    assert_rows(landing.scan_registry(spark, data_dir, tmp_path), [rejected_row])
    assert read_stage_report(tmp_path, "registry") == {
        "records": 0,
        "rejected_files": 1,
    }


def test_registry_directory_matches_table_source(spark, awkward_dir, tmp_path):
    downloads = read_table_rows(awkward_dir, "registry_files")
    for name, _, content in downloads:
        (tmp_path / name).write_bytes(content)
    records_df = landing.scan_registry(spark, "unused", files_path=str(tmp_path))
    assert_rows(records_df, brute_force.parse_registry_records(downloads))


def test_read_registry_raises_on_missing_columns(spark, tmp_path):
    (tmp_path / "registry.csv").write_text("CODIGO;CNPJ\n1;2\n")
    with pytest.raises(MissingColumnError, match="CODIGO, CNPJ"):
        read_registry(spark, "unused", str(tmp_path / "registry.csv"))


def test_normalizes_exported_tables_with_different_schemas(spark, tmp_path):
    exports = {
        "1T2025 a+b.parquet": {
            "Conta": ["311", "411"],
            " valor ": ["1", "1.000,50"],
            "X": [1, 2],
        },
        "2T2025.parquet": {
            "REG_ANS": ["007"],
            "CD_CONTA_CONTABIL": ["42"],
            "SALDO": ["n/d"],
        },
    }
    for name, columns in exports.items():
        pq.write_table(pa.table(columns), tmp_path / name)
    ledger_df = normalize_ledger(spark, "unused", str(tmp_path)).drop(
        "archive_name", "member_path"
    )
    expected = [
        (2, None, "411", None, Decimal("1000.50"), "1T2025 a+b.parquet"),
        (1, "007", "42", None, 0, "2T2025.parquet"),
    ]
    assert_rows(ledger_df, expected)
