"""Tests for business operators on edge cases not covered by the sample tables."""

import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from quarterbook.operators.summary import build_expense_summary
from quarterbook.operators.validation import BAD_TAX_ID, Rule, validate
from quarterbook.plans.companies import similar_operator_names
from quarterbook.plans.companies_sql import SIMILAR_OPERATOR_NAMES
from quarterbook.plans.ledger import parent_account_check
from quarterbook.plans.ledger_sql import PARENT_ACCOUNT_CHECK
from quarterbook.schemas import CONSOLIDATED_SCHEMA, ENRICHED_SCHEMA
from tests.support import assert_matches_sql, assert_rows, make_tax_id, write_tables


def test_standard_rules_take_precedence_over_extra_rules(spark):
    rows = [(make_tax_id(1), "A", "1", year, "5") for year in ("2025", "1999", None)]
    consolidated_df = spark.createDataFrame(
        [*rows, ("bad", "A", "1", "1998", "5")], CONSOLIDATED_SCHEMA
    )
    validated_df = validate(consolidated_df, [Rule(F.col("Ano") >= "2000", "too old")])
    expected = [
        ("2025", None),
        ("1999", "too old"),
        (None, "too old"),
        ("1998", BAD_TAX_ID),
    ]
    assert_rows(validated_df.select("Ano", "motivo_rejeicao"), expected)


def test_summary_statistics_round_half_even_and_preserve_precision(spark):
    amounts_by_name = {
        "down": ["1.00", "1.00", "1.00", "1.01"],
        "up": ["1.00", "1.00", "1.00", "1.03"],
        "even": ["0.02", "0.03"],
        "large": ["9999999999999.97", "9999999999999.98", "9999999999999.99"],
        None: ["1"],
    }
    rows = [
        ("id", name, Decimal(amount), "SP")
        for name, amounts in amounts_by_name.items()
        for amount in amounts
    ]
    summary_df = build_expense_summary(spark.createDataFrame(rows, ENRICHED_SCHEMA))
    actual = {
        row[0]: (row.Media_Despesas, row.Desvio_Padrao) for row in summary_df.collect()
    }
    assert actual == {
        "down": (1.0, 0.0),
        "up": (1.01, 0.02),
        "even": (0.02, 0.01),
        "large": (9999999999999.98, 0.01),
    }


def test_finds_parent_accounts_in_deep_chart_of_accounts(spark, tmp_path):
    account_codes = [
        "4" * length + suffix for length in range(1, 40, 2) for suffix in ("", "1", "2")
    ]
    ledger_rows = [
        (index, "a.zip", "1T2025.csv", None, "1", code, None, None, str(index), None)
        for index, code in enumerate(account_codes)
    ]
    data_dir = write_tables(tmp_path, {"ledger_lines": ledger_rows})
    assert_matches_sql(
        parent_account_check(spark, data_dir), data_dir, PARENT_ACCOUNT_CHECK
    )


@pytest.mark.parametrize("closing", ["", " ASSISTENCIA MEDICA E HOSPITALAR LTDA"])
def test_fuzzy_matching_finds_all_pairs_among_near_duplicate_names(
    spark, tmp_path, closing
):
    rng = random.Random(5)

    def apply_random_edits(name):
        for _ in range(rng.randrange(3)):
            position = rng.randrange(len(name) + 1)
            tail = name[position + rng.randrange(2) :]
            name = name[:position] + rng.choice(["", "A", "X"]) + tail
        return name

    prefixes = ["", "UNIAO SAUDE", "COOPERATIVA DE TRABALHO MEDICO DA REGIAO DE "]
    stems = ["".join(rng.choices("ABCD", k=rng.randrange(8))) for _ in range(120)]
    names = [
        apply_random_edits(prefix + stem + closing)
        for prefix in prefixes
        for stem in stems * 2
    ]
    operator_rows = [
        (f"{index:04}", name, None, None, None) for index, name in enumerate(names)
    ]
    data_dir = write_tables(tmp_path, {"dim_operadoras": operator_rows})
    assert_matches_sql(
        similar_operator_names(spark, data_dir), data_dir, SIMILAR_OPERATOR_NAMES
    )
