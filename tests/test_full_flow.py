"""End-to-end tests from ZIP archives to reports, on synthetic data with hand-computed results."""

import json
from collections import Counter
from datetime import date, datetime
from decimal import Decimal

import pytest
from quarterbook.core.storage import MissingInputError
from quarterbook.plans import expenses, full_run, reports, stages, warehouse
from tests.support import (
    assert_rows,
    read_exported_rows,
    read_stage_report,
    write_tables,
    make_zip,
)

ALFA, BETA = "11222333000181", "01234567000195"
REGISTRY_CSV = f"""REGISTRO_OPERADORA;CNPJ;RAZAO_SOCIAL;MODALIDADE;UF
100001;{ALFA};ALFA SAÚDE;Medicina de Grupo;SP
100002;{ALFA};ALFA NOVA;Autogestão;RJ
100003;{BETA};BETA;Cooperativa Médica;MG
100004;12345678000195;GAMA;;
100005;11222333000180;DELTA;Autogestão;RJ
100006;10000008000101;;Autogestão;BA
"""
FIRST_QUARTER_CSV = """REG_ANS;CD_CONTA_CONTABIL;VL_SALDO_FINAL
100001;411;1.000,00
100002;412;200,00
100003;411;100,00
100004;411;300,00
100001;311;999,00
100001;411;0,00
100003;411;abc
100003;411;
"""
SECOND_QUARTER_CSV = """valor,conta,cd_operadora
"1.800,00",411,100001
"400,00",411,100003
"-50,00",411,100001
"-10,00",411,100005
"70,00",411,100006
"80,00",411,999999
"""
EXPECTED_SUMMARY = [
    ("ALFA SAÚDE", "SP", 3000, 1000.0, 800.0, 3, 1),
    ("BETA", "MG", 500, 250.0, 212.13, 2, 2),
    ("GAMA", "Não Informado", 300, 300.0, 0.0, 1, 3),
]


@pytest.fixture(scope="module")
def raw(tmp_path_factory):
    """Write the raw inputs and return the paths of the landing directory and the registry file."""
    raw_dir = tmp_path_factory.mktemp("raw")
    for name, text in (("1T2025", FIRST_QUARTER_CSV), ("2T2025", SECOND_QUARTER_CSV)):
        (raw_dir / f"{name}.zip").write_bytes(
            make_zip([(f"{name}.csv", text.encode())])
        )
    (raw_dir / "registry.csv").write_text(REGISTRY_CSV, encoding="latin-1")
    return {
        "archives_path": str(raw_dir),
        "registry_path": str(raw_dir / "registry.csv"),
    }


@pytest.fixture(scope="module")
def out(spark, raw, tmp_path_factory):
    """Run each stage separately on the upstream CSV exports and return the output directory."""
    out = tmp_path_factory.mktemp("out")
    registry_path = raw["registry_path"]
    expenses.ingest_archives(spark, "", out, raw["archives_path"])
    expenses.consolidate_expenses(spark, "", out, f"{out}/ledger.csv", registry_path)
    expenses.validate_expenses(
        spark, "", out, f"{out}/consolidated.csv.gz", as_text=True
    )
    expenses.enrich_expenses(spark, "", out, f"{out}/valid.csv", registry_path)
    expenses.summarize_expenses(spark, "", out, f"{out}/enriched.csv")
    warehouse.load_star_schema(
        spark, "", out, f"{out}/valid.csv", f"{out}/enriched.csv"
    )
    return out


def test_stages_report_row_counts(out):
    assert read_stage_report(out, "ingest") == {"lines": 13, "faults": 0}
    assert read_stage_report(out, "consolidate") == {
        "before_cleaning": 13,
        "after_cleaning": 11,
    }
    assert read_stage_report(out, "validate") == {
        "loaded": 11,
        "valid": 6,
        "rejected": 5,
    }
    assert read_stage_report(out, "enrich") == {
        "lines": 6,
        "registry": 6,
        "registry_unique": 5,
    }


def test_only_rejected_rows_have_rejection_reason(out):
    reasons = Counter(
        row["motivo_rejeicao"] for row in read_exported_rows(out / "rejected.csv")
    )
    assert reasons == {
        "CNPJ Inválido": 2,
        "Valor Zerado ou Negativo": 2,
        "Razão Social Vazia": 1,
    }
    assert all(
        "motivo_rejeicao" not in row for row in read_exported_rows(out / "valid.csv")
    )


def test_summary_is_exported_sorted_as_csv_and_gzip(spark, out):
    assert_rows(spark.read.parquet(f"{out}/summary.parquet"), EXPECTED_SUMMARY)
    csv_rows = read_exported_rows(out / "summary.csv")
    assert [row["RazaoSocial"] for row in csv_rows] == ["ALFA SAÚDE", "BETA", "GAMA"]
    assert read_exported_rows(out / "summary.csv.gz") == csv_rows


def test_reports_run_on_loaded_star_schema(spark, out, tmp_path):
    expected_growth = [
        (1, BETA, "BETA", 100, 400, 300.0),
        (2, ALFA, "ALFA SAÚDE", 1200, 1800, 50.0),
    ]
    assert_rows(reports.top_growth(spark, out), expected_growth)
    expected_regions = [(1, "SP", 3000, 1000.0, 1), (2, "MG", 500, 250.0, 1)]
    assert_rows(reports.top_regions(spark, out), expected_regions)
    assert_rows(reports.above_market(spark, out), [(ALFA, "ALFA SAÚDE", 2)])
    assert_rows(reports.above_market_by_name(spark, out), [(1, "ALFA SAÚDE", 2)])
    reports.dashboard_statistics(spark, out, tmp_path)
    (part_file,) = (tmp_path / "statistics.json").glob("part-*")
    assert json.loads(part_file.read_text()) == {
        "total_geral": 3800,
        "media_lancamento": 3800 / 6,
        "top_5_operadoras": [
            {"razao_social": row[0], "total": row[2]} for row in EXPECTED_SUMMARY
        ],
        "distribuicao_uf": [{"uf": "SP", "total": 3000}, {"uf": "MG", "total": 500}],
    }


@pytest.mark.parametrize(
    "stopped_in", ["store_consolidated", "store_enriched", "store_summary"]
)
def test_interrupted_run_resumes_after_last_completed_stage(
    spark, raw, tmp_path, monkeypatch, stopped_in
):
    def interrupt(*_):
        raise InterruptedError("stopped by the test")

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(stages, stopped_in, interrupt)
        full_run.archives_to_summary(spark, "", tmp_path, **raw)
    monkeypatch.setattr(stages, "store_ingested", interrupt)
    assert_rows(
        full_run.archives_to_summary(spark, "", tmp_path, **raw), EXPECTED_SUMMARY
    )


def test_stages_run_individually_but_require_upstream_output(spark, raw, tmp_path):
    with pytest.raises(MissingInputError, match="ingest before validate"):
        full_run.archives_to_summary(spark, "", tmp_path, **raw, only="validate")
    for stage in full_run.STAGES:
        result_df = full_run.archives_to_summary(spark, "", tmp_path, **raw, only=stage)
    assert_rows(result_df, EXPECTED_SUMMARY)


def test_new_run_overwrites_completed_run(spark, raw, tmp_path):
    full_run.archives_to_summary(spark, "", tmp_path, **raw)
    archive = make_zip([("3T2025.csv", b"REG_ANS;CONTA;VALOR\n100003;4;1,50")])
    write_tables(
        tmp_path / "in",
        {"filing_archives": [("new.zip", datetime(2026, 1, 1), archive)]},
    )
    result_df = full_run.archives_to_summary(
        spark, tmp_path / "in", tmp_path, registry_path=raw["registry_path"]
    )
    assert_rows(result_df, [("BETA", "MG", Decimal("1.50"), 1.5, 0.0, 1, 1)])
    assert len(read_exported_rows(tmp_path / "summary.csv.gz")) == 1


def test_only_latest_portal_archives_are_consolidated(spark, raw, tmp_path):
    def make_listing_page(*links: str) -> str:
        return "".join(f'<a href="{link}">x</a>' for link in links)

    def make_archive_row(name: str, text: str) -> tuple:
        return (
            f"{name}.zip",
            datetime(2026, 1, 1),
            make_zip([(f"{name}.csv", text.encode())]),
        )

    archive_listing = make_listing_page(
        *(f"{quarter}T2025.zip" for quarter in (1, 2, 3, 4))
    )
    portal_urls = ["https://one.example/", "https://mirror.example/"]
    tables = {
        "listing_pages": [
            *((url, True, make_listing_page("2025/")) for url in portal_urls),
            *((f"{url}2025/", False, archive_listing) for url in portal_urls),
        ],
        "filing_archives": [
            make_archive_row("1T2025", FIRST_QUARTER_CSV),
            make_archive_row("2T2025", SECOND_QUARTER_CSV),
            make_archive_row("3T2025", ""),
        ],
    }
    data_dir = write_tables(tmp_path, tables)
    out = tmp_path / "out"
    consolidated_df = full_run.portals_to_consolidated(
        spark, data_dir, out, None, raw["registry_path"]
    )
    expected = [
        (1, 1, ALFA, "ALFA SAÚDE", 1800),
        (2, 3, BETA, "BETA", 400),
        (3, 1, ALFA, "ALFA SAÚDE", -50),
        (4, 5, "11222333000180", "DELTA", -10),
        (5, 6, "10000008000101", "N/A", 70),
        (6, None, "N/A", "N/A", 80),
    ]
    source = "2T2025.zip", "2T2025.csv"
    assert_rows(
        consolidated_df,
        [(*source, *fields, 2, 2025, amount) for *fields, amount in expected],
    )
    assert {row["filename"] for row in read_exported_rows(out / "to_fetch.csv")} == {
        "4T2025.zip"
    }
    assert read_stage_report(out, "ingest") == {"lines": 6, "faults": 1}
    assert len(read_exported_rows(out / "consolidated.csv.gz")) == len(expected)
