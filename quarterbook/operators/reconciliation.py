"""Reconciliation of row counts and amounts between the raw ledger and the summary.

Consolidation and validation treat lines identically if they share a registration, source file and
amount sign. The ledger is therefore pre-aggregated by those keys in one scan, and the aggregated
rows, with their line counts and totals, go through the same transformations as individual lines.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterbook.core.joins import lookup_join
from quarterbook.core.storage import materialize
from quarterbook.functions.money import sum_where
from quarterbook.operators.consolidation import join_registry_identity
from quarterbook.operators.enrichment import enrich_companies, registry_counts
from quarterbook.operators.ledger import (
    is_expense,
    is_unparseable,
    parse_amounts,
    source_periods,
)
from quarterbook.operators.summary import GROUP_KEYS
from quarterbook.operators.validation import (
    BAD_AMOUNT,
    BAD_NAME,
    BAD_TAX_ID,
    REASON_COLUMN,
    apply_rules,
    filter_valid_rows,
)

_REJECTED_TOTALS = {
    "bad_id_total": BAD_TAX_ID,
    "bad_amount_total": BAD_AMOUNT,
    "bad_name_total": BAD_NAME,
}


def _preaggregate_ledger(ledger_df: DataFrame) -> DataFrame:
    aggregated_df = (
        parse_amounts(ledger_df.filter(is_expense()))
        .groupBy("reg_ans", "arquivo_origem", F.signum("amount").alias("sign"))
        .agg(
            F.min("line_id").alias("line_id"),
            F.count("*").alias("line_count"),
            F.count_if(is_unparseable()).alias("unparseable_count"),
            sum_where("amount").alias("ValorDespesas"),
        )
    )
    return materialize(source_periods(aggregated_df))


def _count_lines(condition: Column | None = None, column: str = "line_count") -> Column:
    line_count = (
        F.col(column) if condition is None else F.when(condition, F.col(column))
    )
    return F.coalesce(F.sum(line_count), F.lit(0))


def stage_counts(ledger_df: DataFrame, registry_df: DataFrame) -> DataFrame:
    """Return the ``row_count`` at each pipeline ``stage``, from raw ledger to summary."""
    aggregated_df = _preaggregate_ledger(ledger_df)
    validated_df = materialize(
        apply_rules(join_registry_identity(aggregated_df, registry_df))
    )
    is_consolidated = ~F.col("sign").eqNullSafe(0)
    companies_df = (
        filter_valid_rows(validated_df).select("CNPJ", "RazaoSocial").distinct()
    )
    groups_df = (
        enrich_companies(companies_df, registry_df).select(*GROUP_KEYS).distinct()
    )
    count_dfs = [
        ledger_df.agg(F.count("*").alias("raw")),
        aggregated_df.agg(
            _count_lines().alias("expense"),
            _count_lines(column="unparseable_count").alias("unparseable_amount"),
            _count_lines(F.col("ano") == 0).alias("no_year"),
            _count_lines(F.col("trimestre") == 0).alias("no_quarter"),
        ),
        validated_df.agg(
            _count_lines().alias("joined"),
            _count_lines(is_consolidated).alias("consolidated"),
            _count_lines(F.col(REASON_COLUMN).isNull()).alias("valid"),
            _count_lines(is_consolidated & F.col(REASON_COLUMN).isNotNull()).alias(
                "rejected"
            ),
        ),
        registry_counts(registry_df),
        groups_df.agg(F.count("*").alias("summary_groups")),
    ]
    return reduce(
        DataFrame.union,
        (df.unpivot([], None, "stage", "row_count") for df in count_dfs),
    )


def amount_reconciliation(ledger_df: DataFrame, registry_df: DataFrame) -> DataFrame:
    """Reconcile ledger expenses plus registry join fan-out with valid and rejected totals.

    Returns one row per period. The two sides are computed independently so that comparing them is
    a meaningful check.
    """
    period_columns = ["ano", "trimestre"]
    amount = F.col("ValorDespesas")
    reason = F.col(REASON_COLUMN)
    aggregated_df = _preaggregate_ledger(ledger_df)
    duplicate_counts_df = registry_df.groupBy(
        F.col("registro_operadora").alias("reg_ans")
    ).agg((F.count("*") - 1).cast("decimal(12,0)").alias("repeats"))
    input_totals_df = (
        lookup_join(
            aggregated_df, duplicate_counts_df, ["reg_ans"], spread_by=["line_id"]
        )
        .groupBy(*period_columns)
        .agg(
            sum_where(amount).alias("ledger_total"),
            sum_where(amount * F.col("repeats")).alias("repeat_total"),
        )
    )
    rejected_aggs = (
        sum_where(amount, reason == reason_value).alias(name)
        for name, reason_value in _REJECTED_TOTALS.items()
    )
    output_totals_df = (
        apply_rules(join_registry_identity(aggregated_df, registry_df))
        .groupBy(*period_columns)
        .agg(sum_where(amount, reason.isNull()).alias("valid_total"), *rejected_aggs)
    )
    return input_totals_df.join(output_totals_df, period_columns)
