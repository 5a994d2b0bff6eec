"""Consolidate ledger lines by resolving registration numbers to company tax ids and names."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterbook.core.columns import fill_sentinels, get_source_order_columns
from quarterbook.core.joins import lookup_join
from quarterbook.core.ordering import dedup_keep_first, dedup_keep_first_by_min
from quarterbook.core.sizing import fits_broadcast
from quarterbook.core.storage import materialize
from quarterbook.operators.ledger import (
    drop_zero_amounts,
    filter_account_prefix,
    parse_amounts,
    source_periods,
)
from quarterbook.schemas import NOT_AVAILABLE


def join_registry_identity(lines: DataFrame, registry: DataFrame) -> DataFrame:
    """Left join lines to the registry, adding ``entry_id``, ``CNPJ`` and ``RazaoSocial``.

    A line fans out to one row per matching entry; an unmatched line is kept once. All lines with
    the same tax id get the name from its first line, unless that name is null.

    Names are resolved on the registry side, using the position of each registration's first line,
    so the lines themselves are joined once and never grouped by tax id.
    """
    order_cols = get_source_order_columns(lines)
    first_lines = dedup_keep_first_by_min(
        lines.select("reg_ans", *order_cols), ["reg_ans"], order_cols
    ).select("reg_ans", F.struct(*order_cols).alias("first_line"), "count")
    entries = registry.select(
        F.col("registro_operadora").alias("reg_ans"),
        "entry_id",
        F.col("cnpj").alias("CNPJ"),
        "razao_social",
    )
    if not fits_broadcast(entries):
        # The join will shuffle the lines, and reuses these counts to detect skewed registrations.
        first_lines = materialize(first_lines)
    matched_entries = lookup_join(
        entries, first_lines, ["reg_ans"], "inner", spread_by=["entry_id"]
    )
    first_names = dedup_keep_first(
        matched_entries, ["CNPJ"], ["first_line", "entry_id"]
    ).select("CNPJ", F.col("razao_social").alias("first_name"))
    identities = lookup_join(
        entries, first_names, ["CNPJ"], spread_by=["entry_id"], bounded_by=entries
    ).select(
        "reg_ans",
        "entry_id",
        "CNPJ",
        F.coalesce("first_name", "razao_social").alias("RazaoSocial"),
    )
    return lookup_join(
        lines,
        identities,
        ["reg_ans"],
        spread_by=order_cols,
        bounded_by=entries,
        counts=first_lines,
    )


def build_identified_expenses(ledger: DataFrame, registry: DataFrame) -> DataFrame:
    """Return expense lines with their amount, period and company, including zero amounts."""
    return join_registry_identity(
        source_periods(parse_amounts(filter_account_prefix(ledger))), registry
    )


def clean_expenses(expenses: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Drop zero amounts from ``build_identified_expenses`` and select the consolidated columns."""
    lines = drop_zero_amounts(expenses).select(
        *get_source_order_columns(expenses),
        "CNPJ",
        "RazaoSocial",
        F.col("trimestre").alias("Trimestre"),
        F.col("ano").alias("Ano"),
        F.col("amount").alias("ValorDespesas"),
        *keep,
    )
    return fill_sentinels(lines, {"CNPJ": NOT_AVAILABLE, "RazaoSocial": NOT_AVAILABLE})


def consolidate(
    ledger: DataFrame, registry: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Build consolidated lines from a raw or normalized ledger, retaining the ``keep`` columns."""
    return clean_expenses(build_identified_expenses(ledger, registry), keep)


def to_consolidated_schema(df: DataFrame) -> DataFrame:
    """Rename the ``consolidated_lines`` table's columns to match the consolidated file."""
    return df.select(
        "record_id",
        F.col("cnpj").alias("CNPJ"),
        F.col("razao_social").alias("RazaoSocial"),
        F.col("trimestre").alias("Trimestre"),
        F.col("ano").alias("Ano"),
        F.col("valor_despesas").alias("ValorDespesas"),
    )


def canonical_names(
    lines: DataFrame, key_col: str = "cnpj", name_col: str = "razao_social"
) -> DataFrame:
    """Standardize each tax id's name to the one on its first line, and add ``was_renamed``.

    Lines keep their original name if the tax id or that first name is null or ``NOT_AVAILABLE``.
    """
    order_cols = get_source_order_columns(lines)
    identified_lines = lines.filter(F.col(key_col) != NOT_AVAILABLE).select(
        key_col, name_col, *order_cols
    )
    first_names = (
        dedup_keep_first_by_min(identified_lines, [key_col], order_cols)
        .filter(F.col(name_col) != NOT_AVAILABLE)
        .select(key_col, F.col(name_col).alias("first_name"))
    )
    canonical_name = F.coalesce("first_name", name_col)
    return (
        lookup_join(lines, first_names, [key_col], spread_by=order_cols)
        .withColumns(
            {
                name_col: canonical_name,
                "was_renamed": ~canonical_name.eqNullSafe(F.col(name_col)),
            }
        )
        .select(*lines.columns, "was_renamed")
    )
