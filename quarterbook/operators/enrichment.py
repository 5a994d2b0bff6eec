"""Enrich validated lines with company attributes from the registry."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterbook.core.columns import fill_sentinels, get_source_order_columns
from quarterbook.core.joins import lookup_join
from quarterbook.core.ordering import dedup_keep_first
from quarterbook.schemas import NOT_PROVIDED

# Maps each column added by enrichment to its source column in the registry.
ENRICHMENT_COLUMNS = {
    "Modalidade": "modalidade",
    "RegistroANS": "registro_operadora",
    "UF": "uf",
}


def dedup_registry(registry: DataFrame) -> DataFrame:
    """Deduplicate the registry by tax id, keeping the first entry and adding ``entry_count``."""
    entries = registry.select(
        "entry_id", "cnpj", "registro_operadora", "razao_social", "modalidade", "uf"
    )
    return dedup_keep_first(entries, ["cnpj"], ["entry_id"], count_as="entry_count")


def registry_counts(registry: DataFrame) -> DataFrame:
    """Return one row with the number of entries and distinct tax ids, counting null as one id."""
    return (
        registry.groupBy("cnpj")
        .count()
        .agg(
            F.coalesce(F.sum("count"), F.lit(0)).alias("registry"),
            F.count("*").alias("registry_unique"),
        )
    )


def _select_missing_attributes(df: DataFrame, registry: DataFrame) -> DataFrame:
    """Select the registry keys and the attributes missing from ``df``, under their output names."""
    missing_cols = (
        F.col(old).alias(new)
        for new, old in ENRICHMENT_COLUMNS.items()
        if new not in df.columns
    )
    return registry.select(F.col("cnpj").alias("CNPJ"), "entry_id", *missing_cols)


def _dedup_entries(entries: DataFrame) -> DataFrame:
    return dedup_keep_first(entries, ["CNPJ"], ["entry_id"]).drop("entry_id")


def _select_output_columns(joined: DataFrame, input_df: DataFrame) -> DataFrame:
    filled = fill_sentinels(joined, {"Modalidade": NOT_PROVIDED, "UF": NOT_PROVIDED})
    return filled.select(*dict.fromkeys([*input_df.columns, *ENRICHMENT_COLUMNS]))


def enrich(lines: DataFrame, registry: DataFrame) -> DataFrame:
    """Add the attributes missing from ``lines`` using the first registry entry for each ``CNPJ``.

    No line is dropped or duplicated, and skewed operators are distributed across several tasks.
    """
    entries = _select_missing_attributes(lines, registry)
    salt_cols = get_source_order_columns(lines) or lines.columns
    joined = lookup_join(
        lines,
        _dedup_entries(entries),
        ["CNPJ"],
        spread_by=salt_cols,
        bounded_by=entries,
    )
    return _select_output_columns(joined, lines)


def enrich_companies(companies: DataFrame, registry: DataFrame) -> DataFrame:
    """Like ``enrich``, but for input with one row per company, where the join key has no skew.

    The attributes depend on the tax id alone, so a job that needs only totals can aggregate first.
    """
    first_entries = _dedup_entries(_select_missing_attributes(companies, registry))
    return _select_output_columns(
        companies.join(first_entries, "CNPJ", "left"), companies
    )
