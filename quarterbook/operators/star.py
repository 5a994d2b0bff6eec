"""Build and update the warehouse's expense fact table and operator dimension."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterbook.core.columns import (
    MissingColumnError,
    conform_schema,
    fill_sentinels,
    resolve_columns,
    get_source_order_columns,
)
from quarterbook.core.joins import lookup_join
from quarterbook.core.ordering import dedup_keep_first_by_min, add_row_number
from quarterbook.functions.money import sum_where
from quarterbook.functions.periods import parse_date, parse_quarter_start
from quarterbook.operators.enrichment import dedup_registry, enrich_companies
from quarterbook.operators.ledger import coerce_amounts
from quarterbook.operators.validation import Rule, check_tax_ids
from quarterbook.schemas import NOT_AVAILABLE, NOT_PROVIDED, TABLE_SCHEMAS

# Accepted input column names, in order of precedence.
DATE_ALIASES = ("Data", "DATA", "data", "DATA_EVENTO")
FACT_ALIASES = {
    "fact_id": ("fact_id", "record_id"),
    "cnpj": ("CNPJ", "cnpj"),
    "data_referencia": ("data_referencia",),
    "conta_contabil": ("cd_conta_contabil", "conta_contabil"),
    "valor_despesa": ("ValorDespesas", "VALOR", "valor"),
}
DIMENSION_ALIASES = {
    "cnpj": ("CNPJ", "cnpj"),
    "razao_social": ("RazaoSocial", "RAZAO_SOCIAL"),
    "registro_ans": ("RegistroANS", "REGISTRO_ANS"),
    "modalidade": ("Modalidade", "MODALIDADE"),
    "uf": ("UF", "uf"),
}

AMBIGUOUS_QUARTER = "Período Indefinido"

_MERGED_ATTRIBUTES = ("razao_social", "registro_ans", "modalidade", "uf")


def with_fact_date(df: DataFrame) -> DataFrame:
    """Add ``data_referencia`` from the year and quarter columns, or a date column if absent."""
    date_column = next((name for name in DATE_ALIASES if name in df.columns), None)
    if {"Ano", "Trimestre"}.issubset(df.columns):
        fact_date = parse_quarter_start(F.col("Ano"), F.col("Trimestre"))
    elif date_column:
        raw_date = F.col(date_column).cast("string")
        fact_date = F.coalesce(parse_date(raw_date), raw_date.try_cast("date"))
    else:
        raise MissingColumnError(
            f"Cannot date the lines: expected Ano and Trimestre or one of {list(DATE_ALIASES)}, "
            f"found {df.columns}."
        )
    return df.withColumn("data_referencia", fact_date)


def with_fact_ids(valid_df: DataFrame) -> DataFrame:
    """Add ``fact_id``, a consecutive surrogate key starting at 1, in source order."""
    return add_row_number(valid_df, get_source_order_columns(valid_df), "fact_id")


def build_fact(valid_df: DataFrame) -> DataFrame:
    """Build the fact table with one row per valid line. Duplicates are legitimate and are kept.

    Input ids are reused, or generated if there is no id column. The account column is included only
    if the input has one, so reports that require accounts can detect that it is missing.
    """
    if not set(FACT_ALIASES["fact_id"]) & set(valid_df.columns):
        valid_df = with_fact_ids(valid_df)
    fact_df = resolve_columns(
        with_fact_date(valid_df), FACT_ALIASES, optional=["conta_contabil"]
    )
    return coerce_amounts(fact_df, "valor_despesa").withColumn(
        "fact_id", fact_df.fact_id.cast("long")
    )


def build_dim(enriched_df: DataFrame) -> DataFrame:
    """Build the operator dimension from the first enriched row for each tax id."""
    order_cols = get_source_order_columns(enriched_df)
    df = resolve_columns(
        enriched_df, DIMENSION_ALIASES, ["registro_ans", "modalidade"], keep=order_cols
    )
    if "modalidade" not in df.columns:
        df = fill_sentinels(df, {"modalidade": NOT_AVAILABLE})
    return conform_schema(
        dedup_keep_first_by_min(df, ["cnpj"], order_cols),
        TABLE_SCHEMAS["dim_operadoras"],
    )


def build_dim_from_valid(valid_df: DataFrame, registry_df: DataFrame) -> DataFrame:
    """Equivalent to ``build_dim(enrich(valid_df, registry_df))``, but deduplicates first."""
    order_cols = get_source_order_columns(valid_df)
    deduped_df = dedup_keep_first_by_min(
        valid_df.select(*order_cols, "CNPJ", "RazaoSocial"), ["CNPJ"], order_cols
    )
    return resolve_columns(enrich_companies(deduped_df, registry_df), DIMENSION_ALIASES)


def denormalize_fact(fact_df: DataFrame, dim_df: DataFrame) -> DataFrame:
    """Inner join the fact table to the operator dimension on tax id."""
    return lookup_join(fact_df, dim_df, ["cnpj"], "inner", spread_by=["fact_id"])


def count_key_violations(fact_df: DataFrame, dim_df: DataFrame) -> DataFrame:
    """Return one row counting null or duplicate primary keys in each table, and fact tax ids
    missing from the dimension. All three counts are 0 in a consistent warehouse.
    """

    def find_invalid_keys(df: DataFrame, key: str) -> DataFrame:
        return df.groupBy(key).count().filter(f"count > 1 or {key} is null")

    violations = {
        "bad_fact_ids": find_invalid_keys(fact_df, "fact_id"),
        "bad_operator_ids": find_invalid_keys(dim_df, "cnpj"),
        "missing_operators": fact_df.select("cnpj")
        .distinct()
        .join(dim_df, "cnpj", "anti"),
    }
    labeled_dfs = (
        df.select(F.lit(name).alias("fault")) for name, df in violations.items()
    )
    counts = (F.count_if(F.col("fault") == name).alias(name) for name in violations)
    return reduce(DataFrame.union, labeled_dfs).agg(*counts)


def merge_dimension(existing_df: DataFrame, registry_df: DataFrame) -> DataFrame:
    """Upsert the first registry entry for each valid tax id into the existing dimension.

    Nulls in the registry do not overwrite existing values, and no rows are deleted. ``change_kind``
    marks each row as inserted, updated or unchanged.
    """
    attributes = F.struct(*_MERGED_ATTRIBUTES)
    updates_df = (
        check_tax_ids(dedup_registry(registry_df))
        .filter("is_valid")
        .withColumnRenamed("registro_operadora", "registro_ans")
        .select("cnpj", attributes.alias("new"))
    )
    joined_df = existing_df.select("cnpj", attributes.alias("old")).join(
        updates_df, "cnpj", "full"
    )
    is_new = F.col("old").isNull()
    merged_cols = {
        name: F.coalesce(f"new.{name}", f"old.{name}") for name in _MERGED_ATTRIBUTES
    }
    for name in ("modalidade", "uf"):
        merged_cols[name] = F.coalesce(merged_cols[name], F.when(is_new, NOT_PROVIDED))
    change_kind = F.when(is_new, "inserted").when(
        attributes == F.col("old"), "unchanged"
    )
    return joined_df.withColumns(merged_cols).select(
        "cnpj",
        *_MERGED_ATTRIBUTES,
        change_kind.otherwise("updated").alias("change_kind"),
    )


def rule_unambiguous_quarter() -> Rule:
    """Require a valid year and quarter, because a reload overwrites entire quarters."""
    is_valid_quarter = F.col("Trimestre").cast("string").isin("1", "2", "3", "4")
    is_valid_year = F.col("Ano").cast("string").rlike(r"\A[1-9]\d{3}\z")
    return Rule(is_valid_quarter & is_valid_year, AMBIGUOUS_QUARTER)


def build_incoming_fact(valid_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Convert valid, dated rows to the schema of the existing fact table.

    New ids start after the maximum id in the retained quarters, which keeps reloads idempotent.
    """
    if "record_id" not in valid_df.columns:
        valid_df = add_row_number(
            valid_df, [*get_source_order_columns(valid_df), "CNPJ"], "record_id"
        )
    max_retained_id_df = (
        existing_df.groupBy("data_referencia")
        .agg(F.max("fact_id").alias("fact_id"))
        .join(valid_df.select("data_referencia").distinct(), "data_referencia", "anti")
        .agg(F.coalesce(F.max("fact_id"), F.lit(0)))
    )
    return valid_df.select(
        F.try_add(max_retained_id_df.scalar(), F.try_add("record_id", F.lit(1))).alias(
            "fact_id"
        ),
        F.col("CNPJ").alias("cnpj"),
        "data_referencia",
        F.lit(None).cast("string").alias("conta_contabil"),
        F.col("ValorDespesas").alias("valor_despesa"),
    )


def summarize_reload(fact_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Return fact row counts and totals per date and tax id, flagging the reloaded dates."""
    dates_df = incoming_df.select(
        "data_referencia", F.lit(True).alias("is_reloaded")
    ).distinct()
    totals_df = fact_df.groupBy("data_referencia", "cnpj").agg(
        F.count("*").alias("line_count"), sum_where("valor_despesa").alias("total")
    )
    flagged_df = lookup_join(
        totals_df, dates_df, ["data_referencia"], spread_by=["cnpj"]
    )
    return flagged_df.fillna({"is_reloaded": False})
