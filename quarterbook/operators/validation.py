"""Data quality rules for consolidated lines, plus reporting and repair of rejected rows."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterbook.core.columns import get_source_order_columns, with_column_no_pushdown
from quarterbook.core.joins import lookup_join
from quarterbook.core.ordering import dedup_keep_first, top_k_per_group
from quarterbook.core.storage import materialize
from quarterbook.functions.money import sum_where
from quarterbook.functions.tax_ids import (
    has_valid_check_digits,
    restore_tax_id,
    parse_tax_id,
)
from quarterbook.functions.text import is_name_present
from quarterbook.operators.ledger import coerce_amounts

# Rejection reason column for quarantined rows and its values, highest priority first.
REASON_COLUMN = "motivo_rejeicao"
BAD_TAX_ID = "CNPJ Inválido"
BAD_AMOUNT = "Valor Zerado ou Negativo"
BAD_NAME = "Razão Social Vazia"


class Rule(NamedTuple):
    """A validation rule. Rows where ``passes`` is false or null are rejected with ``reason``."""

    passes: Column
    reason: str


def check_tax_ids(
    df: DataFrame, column: str = "cnpj", flag_column: str = "is_valid"
) -> DataFrame:
    """Add ``flag_column``, true if the tax id has valid check digits. The id is not modified."""
    parsed_df = with_column_no_pushdown(df, "_tax_number", parse_tax_id(F.col(column)))
    return parsed_df.withColumn(
        flag_column, has_valid_check_digits("_tax_number")
    ).drop("_tax_number")


def rule_amount_positive(column: str = "ValorDespesas") -> Rule:
    """Require a positive amount, because zeros and reversals are not expenses."""
    return Rule(F.col(column) > 0, BAD_AMOUNT)


def rule_name_present(column: str = "RazaoSocial") -> Rule:
    """Require a company name, because the summary uses it as a grouping key."""
    return Rule(is_name_present(F.col(column)), BAD_NAME)


def _standard_rules() -> list[Rule]:
    return [
        Rule(F.col("_tax_id_ok"), BAD_TAX_ID),
        rule_amount_positive(),
        rule_name_present(),
    ]


def apply_rules(df: DataFrame, extra_rules: Sequence[Rule] = ()) -> DataFrame:
    """Add the first failed rule's reason, or null if all pass. Amounts must already be numeric."""
    failure_reasons = [
        F.when(rule.passes, F.lit(None)).otherwise(rule.reason)
        for rule in (*_standard_rules(), *extra_rules)
    ]
    checked_df = check_tax_ids(df, "CNPJ", "_tax_id_ok")
    return with_column_no_pushdown(
        checked_df, REASON_COLUMN, F.coalesce(*failure_reasons)
    ).drop("_tax_id_ok")


def validate(df: DataFrame, extra_rules: Sequence[Rule] = ()) -> DataFrame:
    """Parse the amounts of consolidated lines and run ``apply_rules``. Does not shuffle."""
    return apply_rules(coerce_amounts(df), extra_rules)


def filter_valid_rows(validated_df: DataFrame) -> DataFrame:
    """Return the rows that passed every rule, without the reason column."""
    return validated_df.filter(F.col(REASON_COLUMN).isNull()).drop(REASON_COLUMN)


def filter_rejected_rows(validated_df: DataFrame) -> DataFrame:
    """Return the rows that failed a rule, with their rejection reason."""
    return validated_df.filter(F.col(REASON_COLUMN).isNotNull())


def rejection_report(df: DataFrame) -> DataFrame:
    """Count failures per rule, evaluated independently, for each tax id with rejected rows."""
    failure_cols = ("bad_id", "bad_amount", "bad_name")
    flagged_df = check_tax_ids(coerce_amounts(df), "CNPJ", "_tax_id_ok").withColumns(
        {
            name: (~rule.passes).cast("int")
            for name, rule in zip(failure_cols, _standard_rules())
        }
    )
    failure_count = F.expr(" + ".join(failure_cols))
    return (
        flagged_df.groupBy(F.col("CNPJ").alias("cnpj"))
        .agg(
            F.count("*").alias("line_count"),
            F.count_if(failure_count > 0).alias("rejected_count"),
            *(F.sum(name).alias(f"{name}_count") for name in failure_cols),
            F.count_if(failure_count > 1).alias("multi_fault_count"),
            sum_where("ValorDespesas", failure_count > 0).alias("rejected_total"),
        )
        .filter(F.col("rejected_count") > 0)
    )


def repair_rejected(rejected_df: DataFrame, registry_df: DataFrame) -> DataFrame:
    """Repair and revalidate quarantined rows, keeping the previous reason in ``old_reason``.

    Tax ids that were read as numbers are restored, and missing names are filled from the first
    registry entry for that id that has a name. Amounts are never changed.
    """
    named_entries_df = registry_df.filter(
        is_name_present(F.col("razao_social"))
    ).select(
        F.col("cnpj").alias("CNPJ"),
        "entry_id",
        F.col("razao_social").alias("registered_name"),
    )
    name_lookup_df = dedup_keep_first(named_entries_df, ["CNPJ"], ["entry_id"]).drop(
        "entry_id"
    )
    restored_df = rejected_df.withColumnRenamed(REASON_COLUMN, "old_reason").withColumn(
        "CNPJ", restore_tax_id(F.col("CNPJ"))
    )
    raw_name = F.col("RazaoSocial")
    filled_name = F.when(is_name_present(raw_name), raw_name).otherwise(
        F.coalesce("registered_name", raw_name)
    )
    joined_df = lookup_join(
        restored_df,
        name_lookup_df,
        ["CNPJ"],
        spread_by=get_source_order_columns(rejected_df),
    )
    return apply_rules(
        joined_df.withColumn("RazaoSocial", filled_name).select(*restored_df.columns)
    )


def filter_newly_valid(repaired_df: DataFrame, valid_df: DataFrame) -> DataFrame:
    """Return the rows recovered by ``repair_rejected`` that are not already in ``valid_df``."""
    # Wrap the source order columns in a struct to make the join null-safe.
    join_key = F.struct(*get_source_order_columns(valid_df)).alias("position")
    recovered_df = filter_valid_rows(repaired_df).select(*valid_df.columns, join_key)
    return recovered_df.join(valid_df.select(join_key), "position", "anti").drop(
        "position"
    )


def audit_sample(validated_df: DataFrame, size: int = 20) -> DataFrame:
    """Draw a weighted, stratified sample of up to ``size`` rows per verdict and reported quarter.

    Rows are selected by the SHA-256 digest of ``record_id``, so the sample is reproducible.
    """
    stratum_cols = ["verdict", "ano", "trimestre"]
    population_df = validated_df.select(
        "record_id",
        F.coalesce(REASON_COLUMN, F.lit("valid")).alias("verdict"),
        *(F.col(name).alias(name.lower()) for name in ("Ano", "Trimestre", "CNPJ")),
        "ValorDespesas",
    )
    population_df = materialize(population_df)
    # Wrap the stratum columns in a struct to make the join null-safe.
    join_key = F.struct(*stratum_cols).alias("stratum")
    sizes_df = (
        population_df.groupBy(*stratum_cols)
        .agg(join_key, F.count("*").alias("stratum_size"))
        .drop(*stratum_cols)
    )
    sample_df = top_k_per_group(
        population_df,
        stratum_cols,
        [F.sha2(F.col("record_id").cast("string"), 256)],
        size,
    )
    weight = F.col("stratum_size") / F.least(F.col("stratum_size"), F.lit(size))
    return (
        sample_df.select("*", join_key)
        .join(sizes_df, "stratum")
        .select(*population_df.columns, "stratum_size", weight.alias("weight"))
    )
