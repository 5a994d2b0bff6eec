"""Jobs for operator master data: registry deduplication, history and entity resolution."""

from pyspark.sql import DataFrame, SparkSession

from quarterbook.operators import enrichment, names, registry
from quarterbook.sources.registry_files import read_registry
from quarterbook.sources.tables import read_table
from quarterbook.sources.warehouse import read_dimension


def dedup_registry(
    spark: SparkSession, data_dir: str, registry_path: str | None = None
) -> DataFrame:
    """Deduplicate the registry to the first entry per tax id, to prevent join fan-out.

    The first entry is kept as is, including nulls, and ``entry_count`` is the number of entries for
    that tax id. Enrichment uses these same entries.
    """
    return enrichment.dedup_registry(read_registry(spark, data_dir, registry_path))


def registry_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of each operator from its registry entries.

    A new version starts when a registration's tax id, name, category or state changes, and ends at
    ``valid_to`` (exclusive). Only the last entry per day is used, and entries without a valid date
    are dropped.
    """
    return registry.registry_history(read_registry(spark, data_dir))


def expenses_as_registered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute quarterly expenses to operator versions with a point-in-time join.

    Unlike consolidation, this counts each line once even if its registration has multiple entries,
    and it tracks state and name changes, including those in ``registry_changes``. Returns one row
    per registration and quarter. The version is null if none was in effect on the quarter's last
    day, or if the lines have no date.
    """
    ledger_df = read_table(spark, data_dir, "ledger_lines")
    changes_df = read_table(spark, data_dir, "registry_changes")
    entries_df = registry.append_registry_changes(
        read_registry(spark, data_dir), changes_df
    )
    return registry.expenses_as_registered(ledger_df, entries_df)


def operator_identity_groups(
    spark: SparkSession, data_dir: str, registry_path: str | None = None
) -> DataFrame:
    """Find connected components of registry entries that share a registration number or tax id.

    Mergers and re-registrations leave one company with several identifiers. Each entry gets its
    group's minimum ``entry_id`` as ``group_id``, plus the group's entry and valid tax id counts.
    """
    return registry.operator_identity_groups(
        read_registry(spark, data_dir, registry_path)
    )


def similar_operator_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy match operator names to find those that reports grouped by name would merge or split.

    Matching ignores case, accents, spaces and punctuation. Returns one row per pair of operators
    with an edit distance of at most two. When many operators share a name, ``namesake_groups``
    produces far fewer rows.
    """
    return names.similar_operator_names(read_dimension(spark, data_dir))


def namesake_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster operators with identical or similar names, with one row per operator, not per pair."""
    return names.namesake_groups(read_dimension(spark, data_dir))
