"""Test reports and queries against hand-computed results for a synthetic 8-row fact table."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from quarterbook.plans import questions, reports
from tests.support import assert_rows, read_exported_rows, make_tax_id, write_tables

A = make_tax_id(1)
B = make_tax_id(2)
C = make_tax_id(3)
D = "123"
Q1, Q2, Q3, Q4 = (date(2021, month, 1) for month in (1, 4, 7, 10))
Q5, DAY = date(2022, 1, 1), date(2025, 3, 1)

OPERATORS = {
    A: (A, "ALFA", "SP", "Grupo"),
    B: (B, "BETA SUL", "SP", "Grupo"),
    C: (C, "ALFA", "RJ", "Odonto"),
    D: (D, "DELTA NORTE", "Não Informado", None),
}
FACT_LINES = [
    (A, Q1, "411", 100),
    (A, Q2, "411", 150),
    (A, Q2, "412", 50),
    (A, Q5, "411", 400),
    (B, Q1, "411", 50),
    (B, Q2, "411", 20),
    (C, Q2, "411", 80),
    ("999", None, None, -10),
]
REQUESTS = [
    (1, "list", None, "alfa", None, None),
    (2, "list", None, None, 2, 3),
    (3, "list", None, "alfa", 0, 5),
    (4, "list", None, "%", None, None),
    (5, "list", None, "beta", 9, 1),
    (6, "detail", A, None, None, None),
    (6, "detail", A, None, None, None),
    (7, "detail", f" {A}", None, None, None),
    (8, "history", B, None, None, None),
    (9, "history", D, None, None, None),
    (10, "history", "999", None, None, None),
    (11, "statistics", None, None, None, None),
    (12, "LIST", None, None, None, None),
]


def make_fact_rows(lines: list[tuple]) -> list[tuple]:
    return [
        (row_id, *line, amount and Decimal(amount))
        for row_id, (*line, amount) in enumerate(lines, 1)
    ]


@pytest.fixture(scope="module")
def warehouse(tmp_path_factory) -> str:
    rows_by_table = {
        "fact_despesas": make_fact_rows(FACT_LINES),
        "dim_operadoras": [
            (*attrs, None, category, uf) for *attrs, uf, category in OPERATORS.values()
        ],
        "api_requests": [
            (req_id, datetime(2025, 3, 1, 23), *rest) for req_id, *rest in REQUESTS
        ],
    }
    return write_tables(tmp_path_factory.mktemp("warehouse"), rows_by_table)


def test_region_category_cube_includes_all_subtotals(spark, warehouse):
    by_date = [(Q1, 150, 2, 75.0, 2), (Q2, 220, 3, 220 / 3, 2), (Q5, 400, 1, 400.0, 1)]
    cells = [("SP", "Grupo", *row) for row in [*by_date, (None, 770, 6, 770 / 6, 2)]]
    cells += [("RJ", "Odonto", period, 80, 1, 80.0, 1) for period in (Q2, None)]
    expected = [
        (6, None, None, *row) for row in [by_date[0], (Q2, 300, 4, 75.0, 3), by_date[2]]
    ]
    expected.append((7, None, None, None, 850, 7, 850 / 7, 3))
    for uf, category, period, *metrics in cells:
        for grouping_id, *keys in [
            (0, uf, category),
            (2, uf, None),
            (4, None, category),
        ]:
            expected.append((grouping_id + (period is None), *keys, period, *metrics))
    assert_rows(reports.region_category_cube(spark, warehouse), expected)


def test_out_of_range_page_returns_total_count(spark, warehouse):
    for page, operator in [(2, OPERATORS[C]), (3, [None] * 4)]:
        page_df = questions.find_operators(spark, warehouse, "alfa", page, limit=1)
        assert_rows(page_df, [(*operator, 2, page, 1)])


def test_localized_report_formats_values_and_exports_csv(spark, tmp_path):
    lines = [
        (A, Q2, None, "-1234.5"),
        (B, Q1, None, "0.12"),
        (B, Q1, None, "0.13"),
        (None,) * 4,
    ]
    write_tables(tmp_path, {"fact_despesas": make_fact_rows(lines)})
    expected = [
        (None, None, "-", "0,00", "0,00"),
        (A, Q2, "01/04/2021", "-1.234,50", "-1.234,50"),
        (B, Q1, "01/01/2021", "0,25", "0,125"),
    ]
    assert_rows(reports.localized_report(spark, tmp_path, tmp_path), expected)
    exported = sorted(
        list(row.values()) for row in read_exported_rows(tmp_path / "report.csv")
    )
    assert exported == [[str(cell or "") for cell in row] for row in expected]


def test_outliers_differ_from_median_by_more_than_factor_of_ten(spark, tmp_path):
    lines = [(A, Q1, "411", amount) for amount in (1, 9, 10, 12, 110, 111, -5000)]
    lines += [(A, Q1, "412", amount) for amount in (1, 1, 1, 5000)]
    write_tables(tmp_path, {"fact_despesas": make_fact_rows(lines)})
    expected = [
        (1, A, "411", Q1, 1, 11.0, 1 / 11),
        (6, A, "411", Q1, 111, 11.0, 111 / 11),
    ]
    assert_rows(reports.expense_outliers(spark, tmp_path), expected)
