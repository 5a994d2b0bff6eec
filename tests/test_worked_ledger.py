"""Test jobs against hand-computed results for a synthetic 11-line ledger and its registry."""

from datetime import date, datetime

import pytest
from quarterbook.plans import audits, full_run, quality
from tests.support import assert_rows, read_stage_report, make_tax_id, write_tables

A = make_tax_id(1)
B = make_tax_id(2)
C = make_tax_id(3)
Q1, Q2 = date(2025, 1, 1), date(2025, 4, 1)
FIRST = ("a.zip", "1T2025.csv")
SECOND = ("b.zip", "2T2025.csv")
UNDATED = ("b.zip", "extra.csv")
UNKNOWN = "Não Informado"

ALFA = (A, "ALFA", "Grupo", "SP")
ALFA_MOVED = (A, "ALFA NOVA", "Grupo", "RJ")
BETA = (B, "BETA", None, None)
NO_VERSION = (None,) * 5
REGISTRY = [
    (1, "001", *ALFA, "2020-01-01"),
    (2, "001", *ALFA_MOVED, "2025-05-10"),
    (3, "002", *BETA, "2020-01-01"),
    (4, "003", C, None, "Odonto", "MG", None),
    (5, "004", None, "X", None, None, "2020-02-30"),
]
REGISTRY_CHANGES = [
    (0, "001", *ALFA_MOVED[:3], "ES", "2025-05-10"),
    (1, "003", C, "GAMA", "Odonto", "MG", "30/06/2025"),
    (2, "002", B, "BETA NOVA", None, None, "2025-07-01"),
]
LEDGER = [
    (1, *FIRST, "2025-01-01", "001", "411", "x", "0", "100,00"),
    (2, *FIRST, "2025-01-01", "001", "41", "x", "0", "100,00"),
    (3, *FIRST, "01/04/2025", "002", "411", " y", "0", "50,00"),
    (4, *FIRST, "01/04/2025", "002", "411", " y", "0", "50,00"),
    (5, *FIRST, None, "002", "311", None, "0", "400,00"),
    (6, *SECOND, "2025_02", "001", "411", 'a;"b"\n', "100,00", "300,00"),
    (7, *SECOND, "2025_02", "002", "411", "N/A", "45,00", "400,00"),
    (8, *SECOND, "2025_02", "002", "412", "x", None, "-30,00"),
    (9, *SECOND, "2025_02", "003", "411", "x", None, "7,00"),
    (10, *SECOND, "2025_02", "2.0", "411", "x", None, "9,00"),
    (11, *UNDATED, "s/d", "002", "411", "", None, "n/d"),
]
CONSOLIDATED = [
    (1, A, "ALFA", "10"),
    (2, A, "ALFA SA", "-5"),
    (3, A, None, "0"),
    (4, B, "N/A", "7"),
    (5, B, "BETA", "8"),
    (6, None, "X", "9"),
    (7, B, "BETA", "8"),
]

EXPECTED = {
    "stage_counts": {
        "raw": 11,
        "expense": 10,
        "unparseable_amount": 1,
        "no_year": 1,
        "no_quarter": 1,
        "joined": 13,
        "consolidated": 12,
        "valid": 9,
        "rejected": 3,
        "registry": 5,
        "registry_unique": 4,
        "summary_groups": 2,
    }.items(),
    "amount_reconciliation": [
        (2025, 1, 300, 200, 500, 0, 0, 0),
        (2025, 2, 686, 300, 1000, 9, -30, 7),
        (0, 0, 0, 0, 0, 0, 0, 0),
    ],
    "registry_match_audit": [("001", 2, 3, 500, None), ("2.0", 0, 1, 9, "002")],
    "period_date_mismatches": [
        (*FIRST, Q1, 2, 2, 1, Q1),
        (*SECOND, Q2, 5, 0, 0, Q2),
        (*UNDATED, None, 0, 0, 1, None),
    ],
    "account_rollup": [
        *((2025, 1, prefix, 3, 200, 300) for prefix in ("4", "41")),
        (2025, 1, "411", 3, 200, 200),
        *((2025, 2, prefix, 5, 686, 686) for prefix in ("4", "41")),
        (2025, 2, "411", 4, 716, 716),
        (2025, 2, "412", 1, -30, -30),
        *((0, 0, prefix, 1, 0, 0) for prefix in ("4", "41", "411")),
    ],
    "repeated_ledger_lines": [(3, *FIRST, "002", "411", 1, 50)],
    "balance_continuity": [
        ("001", 2025, 2, 1, 0, 0, None),
        ("002", 2025, 2, 1, 1, 5, "411"),
    ],
    "expense_to_revenue": [
        ("001", 2025, 1, 0, 100, -100, None),
        ("002", 2025, 1, 400, 100, 300, 0.25),
        ("001", 2025, 2, 0, 300, -300, None),
        ("002", 2025, 2, 0, 370, -370, None),
        ("003", 2025, 2, 0, 7, -7, None),
        ("2.0", 2025, 2, 0, 9, -9, None),
    ],
    "expenses_as_registered": [
        ("001", Q1, 1, *ALFA, 2, 200),
        ("001", Q2, 2, *ALFA_MOVED[:3], "ES", 1, 300),
        ("002", Q1, 1, *BETA, 2, 100),
        ("002", Q2, 1, *BETA, 2, 370),
        ("002", None, *NO_VERSION, 1, 0),
        ("003", Q2, 1, C, "GAMA", "Odonto", "MG", 1, 7),
        ("2.0", Q2, *NO_VERSION, 1, 9),
    ],
    "stage_file_round_trip": [
        (line_id, registration, account, description or None, closing_balance, file)
        for line_id, _, file, _, registration, account, description, _, closing_balance in LEDGER
    ],
    "dedup_registry": [
        (1, A, "001", "ALFA", "Grupo", "SP", 2),
        (3, B, "002", "BETA", None, None, 1),
        (4, C, "003", None, "Odonto", "MG", 1),
        (5, None, "004", "X", None, None, 1),
    ],
    "registry_history": [
        ("001", 1, *ALFA, date(2020, 1, 1), date(2025, 5, 10)),
        ("001", 2, *ALFA_MOVED, date(2025, 5, 10), None),
        ("002", 1, *BETA, date(2020, 1, 1), None),
    ],
    "canonical_names": [
        (1, A, "ALFA", False),
        (2, A, "ALFA", True),
        (3, A, "ALFA", True),
        (4, B, "N/A", False),
        (5, B, "BETA", False),
        (6, None, "X", False),
        (7, B, "BETA", False),
    ],
    "rejection_report": [
        (A, 3, 2, 0, 2, 1, 1, -5),
        (B, 3, 1, 0, 0, 1, 0, 7),
        (None, 1, 1, 1, 0, 0, 0, 9),
    ],
}


@pytest.fixture(scope="module")
def tables(tmp_path_factory) -> str:
    rows_by_table = {
        "registry_changes": REGISTRY_CHANGES,
        "ledger_lines": [
            (*line, datetime(2024 + line[0] % 2, 6, 1)) for line in LEDGER
        ],
        "operator_registry": [
            (*row[:4], None, row[4], None, *row[5:]) for row in REGISTRY
        ],
        "consolidated_lines": [
            (*line, "1", "2023", amount) for *line, amount in CONSOLIDATED
        ],
    }
    return write_tables(tmp_path_factory.mktemp("ledger"), rows_by_table)


def test_growth_includes_join_duplicates_and_quarantines_invalid_rows(
    spark, tables, tmp_path
):
    expected = [(1, B, "BETA", 100, 400, 300.0), (2, A, "ALFA", 400, 600, 50.0)]
    assert_rows(full_run.ledger_to_top_growth(spark, tables, tmp_path), expected)
    assert_rows(
        spark.read.parquet(f"{tmp_path}/rejected.parquet").select(
            "line_id", "motivo_rejeicao"
        ),
        [
            (8, "Valor Zerado ou Negativo"),
            (9, "Razão Social Vazia"),
            (10, "CNPJ Inválido"),
        ],
    )


def test_warehouse_load_is_idempotent_and_matches_declared_schema(
    spark, tables, tmp_path
):
    operators = {
        A: ("ALFA", "001", "Grupo", "SP"),
        B: ("BETA", "002", UNKNOWN, UNKNOWN),
    }
    duplicated = [
        (A, Q1, "411", 100),
        (A, Q1, "41", 100),
        (B, Q1, "411", 50),
        (A, Q2, "411", 300),
    ]
    lines = [*(line for line in duplicated for _ in range(2)), (B, Q2, "411", 400)]
    expected = [
        (row_id, *line, *operators[line[0]]) for row_id, line in enumerate(lines, 1)
    ]
    for _ in range(2):
        assert_rows(full_run.ledger_to_warehouse(spark, tables, tmp_path), expected)
    assert not any(read_stage_report(tmp_path, "keys").values())
    assert_rows(
        spark.table("dim_operadoras"),
        [(key, *attrs) for key, attrs in operators.items()],
    )


def test_ledger_profile_reports_column_stats_per_archive(spark, tables):
    profile_df = audits.ledger_profile(spark, tables).filter("archive_name = 'a.zip'")
    assert_rows(
        profile_df.drop("archive_name"),
        [
            ("data_referencia", 5, 1, 0, 2, 10, 10),
            ("reg_ans", 5, 0, 0, 2, 3, 3),
            ("cd_conta_contabil", 5, 0, 0, 3, 2, 3),
            ("descricao", 5, 1, 2, 2, 1, 2),
            ("vl_saldo_inicial", 5, 0, 0, 1, 1, 1),
            ("vl_saldo_final", 5, 0, 0, 3, 5, 6),
        ],
    )


def test_audit_sample_selects_rows_with_lowest_hashes(spark, tables):
    # The SHA-256 digests of the valid ids 1, 7 and 5 start with 6b, 79 and ef.
    sample_df = quality.audit_sample(spark, tables, size=2).drop("ano", "trimestre")
    assert_rows(
        sample_df,
        [
            (1, "valid", A, 10, 3, 1.5),
            (7, "valid", B, 8, 3, 1.5),
            (2, "Valor Zerado ou Negativo", A, -5, 2, 1.0),
            (3, "Valor Zerado ou Negativo", A, 0, 2, 1.0),
            (4, "Razão Social Vazia", B, 7, 1, 1.0),
            (6, "CNPJ Inválido", None, 9, 1, 1.0),
        ],
    )
