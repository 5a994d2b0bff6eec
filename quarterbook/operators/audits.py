"""Data quality checks for the ledger before loading and for the warehouse after loading."""

import math
from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterbook.core.grouping import aggregate_high_cardinality, count_column_values
from quarterbook.core.joins import lookup_join
from quarterbook.functions.money import sum_where
from quarterbook.functions.periods import parse_date
from quarterbook.functions.text import normalize_registration
from quarterbook.operators.ledger import (
    filter_account_prefix,
    is_expense,
    parse_amounts,
    source_periods,
)
from quarterbook.operators.validation import check_tax_ids
from quarterbook.schemas import TOTAL_TYPE

# Ledger columns that hold raw values from the source file.
PROFILED_COLUMNS = (
    "data_referencia",
    "reg_ans",
    "cd_conta_contabil",
    "descricao",
    "vl_saldo_inicial",
    "vl_saldo_final",
)

# Declared maximum lengths of the dimension table's columns.
DIMENSION_MAX_LENGTHS = {
    "cnpj": 20,
    "razao_social": 255,
    "registro_ans": 20,
    "modalidade": 100,
    "uf": 2,
}

# Benford's law: the expected frequency of each leading digit in naturally occurring amounts.
BENFORD_PROBABILITIES = {digit: math.log10(1 + 1 / digit) for digit in range(1, 10)}

# Chi-square critical value for p = 0.001 at eight degrees of freedom. Large samples exceed it on
# negligible differences, so the mean absolute deviation must also be large (Nigrini, 2012).
CHI_SQUARE_THRESHOLD = 26.12
DEVIATION_THRESHOLD = 0.015


def ledger_profile(
    ledger: DataFrame, columns: Sequence[str] = PROFILED_COLUMNS
) -> DataFrame:
    """Profile string columns per archive: null, padded and distinct counts, and min/max length.

    Values are pre-aggregated into counts, which distributes a large archive across all tasks and
    evaluates each distinct string only once.
    """
    cell, count = F.col("cell"), F.col("count")
    is_padded = F.btrim(cell, F.lit(" \t")) != cell
    return (
        count_column_values(ledger, "archive_name", columns)
        .groupBy(
            "archive_name", F.get(F.lit(list(columns)), "position").alias("column_name")
        )
        .agg(
            F.sum(count).alias("line_count"),
            F.sum(F.when(cell.isNull(), count).otherwise(0)).alias("null_count"),
            F.sum(F.when(is_padded, count).otherwise(0)).alias("padded_count"),
            F.count(cell).alias("distinct_count"),
            F.min(F.length(cell)).alias("min_length"),
            F.max(F.length(cell)).alias("max_length"),
        )
    )


def find_duplicate_lines(ledger: DataFrame) -> DataFrame:
    """Return lines duplicated within a file, with the excess expenses caused by the duplicates."""
    file_key = ["archive_name", "arquivo_origem"]
    copy_count = F.col("copy_count")
    duplicates = aggregate_high_cardinality(
        ledger,
        [*file_key, *PROFILED_COLUMNS],
        F.min("line_id").alias("line_id"),
        (F.count("*") - 1).alias("copy_count"),
    ).filter(copy_count > 0)
    excess = F.coalesce(
        F.when(is_expense(), F.col("amount") * copy_count), F.lit(0)
    ).cast(TOTAL_TYPE)
    return parse_amounts(duplicates).select(
        "line_id",
        *file_key,
        "reg_ans",
        "cd_conta_contabil",
        copy_count,
        excess.alias("excess_total"),
    )


def registry_match_audit(ledger: DataFrame, registry: DataFrame) -> DataFrame:
    """Return the registrations on expense lines that match zero or multiple registry entries.

    For an unmatched registration, ``likely_registration`` is the unique registry number, if any,
    that matches after stripping padding, a trailing ``.0`` and leading zeros.
    """
    normalized_key = F.nullif(normalize_registration(F.col("reg_ans")), F.lit(""))
    expense_totals = (
        parse_amounts(filter_account_prefix(ledger))
        .groupBy("reg_ans")
        .agg(F.count("*").alias("line_count"), sum_where("amount").alias("total"))
    )
    entry_counts = registry.groupBy(F.col("registro_operadora").alias("reg_ans")).agg(
        F.count("*").alias("entry_count")
    )
    unique_matches = (
        entry_counts.groupBy(normalized_key.alias("bare"))
        .agg(F.min("reg_ans").alias("registered"), F.count("*").alias("spellings"))
        .filter(F.col("spellings") == 1)
    )
    return (
        expense_totals.join(entry_counts, "reg_ans", "left")
        .fillna({"entry_count": 0})
        .filter(F.col("entry_count") != 1)
        .withColumn("bare", normalized_key)
        .join(unique_matches, "bare", "left")
        .withColumn(
            "likely_registration",
            F.when(F.col("entry_count") == 0, F.col("registered")),
        )
        .select("reg_ans", "entry_count", "line_count", "total", "likely_registration")
    )


def period_date_mismatches(ledger: DataFrame) -> DataFrame:
    """Count each file's lines dated inside and outside the quarter given by its file name."""
    file_key = ["archive_name", "arquivo_origem"]
    quarter = F.col("line_quarter")
    count = F.col("count")
    parsed_quarter = F.trunc(parse_date(F.col("data_referencia")), "quarter")
    quarter_counts = (
        ledger.groupBy(*file_key, "data_referencia")
        .count()
        .groupBy(*file_key, parsed_quarter.alias("line_quarter"))
        .agg(F.sum(count).alias("count"))
    )
    matches_file_quarter = quarter.eqNullSafe(F.col("quarter_start"))

    def count_lines(condition: Column) -> Column:
        return F.sum(F.when(condition, count).otherwise(0))

    frequency_sort_key = F.when(quarter.isNotNull(), F.struct(-count, quarter))
    return (
        source_periods(quarter_counts)
        .groupBy(*file_key, "quarter_start")
        .agg(
            count_lines(quarter.isNotNull() & matches_file_quarter).alias(
                "agreeing_count"
            ),
            count_lines(quarter.isNotNull() & ~matches_file_quarter).alias(
                "differing_count"
            ),
            count_lines(quarter.isNull()).alias("unreadable_count"),
            F.min(frequency_sort_key)["line_quarter"].alias("likely_quarter"),
        )
    )


def _find_violations(
    df: DataFrame, key_col: str, rules: Mapping[str, Column]
) -> DataFrame:
    violated_rules = F.array(
        *(F.when(is_violated, name) for name, is_violated in rules.items())
    )
    return df.select(
        F.explode(violated_rules).alias("rule_name"),
        F.col(key_col).cast("string").alias("row_key"),
    ).filter(F.col("rule_name").isNotNull())


def star_integrity_check(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Return each star schema integrity violation with the key of the offending row.

    Referential integrity is checked between the fact table's distinct tax ids and the dimension.
    Fact rows are then joined only to the orphan ids, which are few unless the warehouse is corrupt.
    """
    reference_date = F.col("data_referencia")
    amount = F.col("valor_despesa")
    fact_keys = fact.select("cnpj").dropna().distinct()
    orphans = fact_keys.join(dim, "cnpj", "anti").withColumn("is_orphan", F.lit(True))
    lines = lookup_join(
        fact, orphans, ["cnpj"], spread_by=["fact_id", amount], bounded_by=fact_keys
    )
    fact_rules = {
        "fact_no_operator": F.col("cnpj").isNull() | F.col("is_orphan"),
        "fact_bad_date": reference_date.isNull()
        | (reference_date != F.trunc(reference_date, "quarter")),
        "fact_bad_amount": amount.isNull() | (amount <= 0),
    }
    operators = check_tax_ids(dim).join(
        fact_keys.withColumn("is_used", F.lit(True)), "cnpj", "left"
    )
    dim_rules = {
        "dim_bad_tax_id": ~F.col("is_valid"),
        "dim_no_expenses": F.col("is_used").isNull(),
        "dim_too_long": reduce(
            or_,
            (F.length(name) > limit for name, limit in DIMENSION_MAX_LENGTHS.items()),
        ),
    }
    return _find_violations(lines, "fact_id", fact_rules).union(
        _find_violations(operators, "cnpj", dim_rules)
    )


def first_digit_screen(fact: DataFrame, min_lines: int = 50) -> DataFrame:
    """Test the leading digits of each operator's positive amounts against Benford's law.

    An account recurs every quarter with a similar amount, so its lines are not independent. Lines
    are grouped into series by account, or by amount if the account is null, and each counts once.
    """
    amount = F.col("valor_despesa")
    series_count = F.col("series_count")
    leading_digit = F.when(
        amount > 0, F.left((amount * 100).cast("long").cast("string"), F.lit(1))
    )
    expected_freqs = {
        f"digit_{digit}": freq for digit, freq in BENFORD_PROBABILITIES.items()
    }
    observed_freqs = (
        F.try_divide(F.count_if(F.col("digit") == str(digit)), F.count("digit")).alias(
            name
        )
        for digit, name in zip(BENFORD_PROBABILITIES, expected_freqs)
    )
    has_min_lines = F.col("line_count") >= min_lines
    deviations = [
        F.when(has_min_lines, F.col(name) - freq)
        for name, freq in expected_freqs.items()
    ]
    chi_square = series_count * sum(
        dev**2 / freq for dev, freq in zip(deviations, expected_freqs.values())
    )
    is_significant = F.col("chi_square") > CHI_SQUARE_THRESHOLD
    return (
        fact.filter(F.col("cnpj").isNotNull())
        .withColumn("digit", leading_digit)
        .groupBy("cnpj", "conta_contabil", F.when(F.isnull("conta_contabil"), amount))
        .agg(F.count("digit").alias("lines"), *observed_freqs)
        .groupBy("cnpj")
        .agg(
            F.sum("lines").alias("line_count"),
            F.count_if(F.col("lines") > 0).alias("series_count"),
            *(F.avg(name).alias(name) for name in expected_freqs),
        )
        .select(
            "cnpj",
            "line_count",
            series_count,
            (sum(map(F.abs, deviations)) / len(deviations)).alias("mean_deviation"),
            chi_square.alias("chi_square"),
            F.array_position(F.array(*deviations), F.greatest(*deviations)).alias(
                "excess_digit"
            ),
        )
        .withColumn(
            "is_suspect",
            is_significant & (F.col("mean_deviation") > DEVIATION_THRESHOLD),
        )
    )
