"""Version history and entity resolution for companies with multiple registry entries."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarterbook.core.graphs import connected_components
from quarterbook.core.joins import lookup_join
from quarterbook.core.storage import materialize
from quarterbook.functions.money import sum_where
from quarterbook.functions.periods import parse_iso_date, to_iso_date_string
from quarterbook.functions.tax_ids import parse_tax_id
from quarterbook.operators.ledger import (
    filter_account_prefix,
    parse_amounts,
    source_periods,
)
from quarterbook.operators.validation import check_tax_ids

TRACKED_COLUMNS = ("cnpj", "razao_social", "modalidade", "uf")


def registry_history(registry_df: DataFrame) -> DataFrame:
    """Build each registration's SCD Type 2 history, versioned on changes to ``TRACKED_COLUMNS``.

    Entries are first deduplicated to the last one per day, so each window partition has at most
    one row per day.
    """
    history_window = Window.partitionBy("registro_operadora").orderBy("valid_from")
    return (
        registry_df.withColumn("valid_from", parse_iso_date(F.col("data_registro")))
        .dropna(subset=["registro_operadora", "valid_from"])
        .groupBy("registro_operadora", "valid_from")
        .agg(F.max_by(F.struct(*TRACKED_COLUMNS), "entry_id").alias("state"))
        .withColumn("earlier", F.lag("state").over(history_window))
        .filter(~F.col("state").eqNullSafe(F.col("earlier")))
        .select(
            "registro_operadora",
            F.row_number().over(history_window).alias("version_no"),
            "state.*",
            "valid_from",
            F.lead("valid_from").over(history_window).alias("valid_to"),
        )
    )


def append_registry_changes(registry_df: DataFrame, changes_df: DataFrame) -> DataFrame:
    """Append subsequent change records to the registry, as input for ``registry_history``.

    Change dates may be in day-first format. A change takes precedence over a registry entry with
    the same date.
    """
    normalized_changes_df = changes_df.withColumn(
        "data_registro", to_iso_date_string(F.col("data_registro"))
    )
    combined_df = registry_df.unionByName(
        normalized_changes_df, allowMissingColumns=True
    )
    # Registry entries have a null change_id, so they sort before changes.
    return combined_df.withColumn("entry_id", F.struct("change_id", "entry_id"))


def expenses_as_registered(ledger_df: DataFrame, registry_df: DataFrame) -> DataFrame:
    """Join each registration's quarterly expenses to its registry version as of quarter end.

    The as-of join unions totals and versions, then forward-fills the latest version within each
    registration. A window partition has at most one total and one version per day.
    """
    expenses_df = source_periods(parse_amounts(filter_account_prefix(ledger_df)))
    totals_df = (
        expenses_df.groupBy("reg_ans", "quarter_start")
        .agg(F.count("*").alias("line_count"), sum_where("amount").alias("total"))
        .withColumn("day", F.last_day(F.add_months("quarter_start", 2)))
    )
    versions_df = registry_history(registry_df).select(
        F.col("registro_operadora").alias("reg_ans"),
        F.col("valid_from").alias("day"),
        F.struct("version_no", *TRACKED_COLUMNS).alias("version"),
    )
    is_total = F.col("line_count").isNotNull()
    as_of_window = Window.partitionBy("reg_ans").orderBy(
        F.asc_nulls_first("day"), is_total
    )
    return (
        totals_df.unionByName(versions_df, allowMissingColumns=True)
        .withColumn("version", F.last("version", ignorenulls=True).over(as_of_window))
        .filter(is_total)
        .select("reg_ans", "quarter_start", "version.*", "line_count", "total")
    )


def operator_identity_groups(registry_df: DataFrame) -> DataFrame:
    """Group entries that are transitively linked by a shared registration or valid tax ID.

    Each entry is represented by the first entry of its registration, and linked to the lowest
    representative with the same tax ID. This avoids generating all pairs for a shared value and
    keeps companies with a single registration out of the graph.
    """

    def join_lookup(df: DataFrame, lookup_df: DataFrame, join_key: str) -> DataFrame:
        return lookup_join(
            df, lookup_df, [join_key], spread_by=["entry_id"], bounded_by=entries_df
        )

    entries_df = check_tax_ids(registry_df).select(
        "entry_id",
        F.nullif("registro_operadora", F.lit("")).alias("registration"),
        F.when(F.col("is_valid"), parse_tax_id(F.col("cnpj"))).alias("tax_id"),
    )
    representatives_df = entries_df.groupBy("registration").agg(
        F.min("entry_id").alias("node")
    )
    nodes_df = materialize(
        join_lookup(entries_df, representatives_df, "registration").select(
            "entry_id", "tax_id", F.coalesce("node", "entry_id").alias("node")
        )
    )
    min_nodes_df = nodes_df.groupBy("tax_id").agg(F.min("node").alias("b"))
    components_df = connected_components(
        join_lookup(nodes_df, min_nodes_df, "tax_id").selectExpr("node as a", "b")
    )
    members_df = materialize(
        join_lookup(nodes_df, components_df, "node").select(
            "entry_id", "tax_id", F.coalesce("component", "node").alias("component")
        )
    )
    groups_df = members_df.groupBy("component").agg(
        F.min("entry_id").alias("group_id"),
        F.count("*").alias("entry_count"),
        F.count_distinct("tax_id").alias("tax_id_count"),
    )
    return join_lookup(members_df, groups_df, "component").select(
        "entry_id", "group_id", "entry_count", "tax_id_count"
    )
