"""Fuzzy matching of operator legal names within edit distance 2, without a cross join.

If two strings are within that distance, their equal-length prefixes (or suffixes) can be made equal
by deleting two characters from each. The hashes of all such deletion variants serve as blocking
keys, and only names that share a bucket are compared in full. Common prefixes and suffixes
("COOPERATIVA DE ...", "... LTDA") produce oversized buckets. Their names are re-bucketed by the
opposite end, then by substrings twice as long, until a substring covers the whole name. No match is
missed, and the cost scales with the number of names and matches.
"""

from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarterbook.core.columns import filter_no_pushdown
from quarterbook.core.graphs import connected_components
from quarterbook.core.joins import lookup_join
from quarterbook.core.ordering import add_row_number
from quarterbook.core.sizing import repartition_if_small, estimate_compute_tasks
from quarterbook.core.storage import materialize
from quarterbook.functions.text import normalize_alphanumeric

MAX_EDIT_DISTANCE = 2
INITIAL_SUBSTRING_LENGTH = 12
MAX_BUCKET_SIZE = 32


def _build_candidate_buckets(names_df: DataFrame, substring_length: int) -> DataFrame:
    """Bucket each distinct substring (``stretch``) by its deletion hashes, dropping singletons.

    A bucket holds the substrings obtained by inserting two characters into the same string. Their
    number is bounded by the alphabet size, regardless of how many names share them.
    """
    substring = F.col("stretch")
    first_pos = F.col("first")
    second_pos = F.col("second")

    def delete_char(text: Column, position: Column) -> Column:
        return F.overlay(text, F.lit(b""), position, 1)

    bucket_window = Window.partitionBy("bucket")
    name_count = F.sum("name_count").over(bucket_window)
    max_name_length = F.max("longest").over(bucket_window)
    # A bucket of complete names cannot be split further, and contains only near matches.
    is_oversized = (name_count > MAX_BUCKET_SIZE) & (max_name_length > substring_length)
    return (
        names_df.groupBy(substring)
        .agg(F.count("*").alias("name_count"), F.max(F.length("name")).alias("longest"))
        .repartition(
            estimate_compute_tasks(names_df, bytes_per_task=1 << 20),
            substring,
            "longest",
        )
        # Padding characters are interchangeable, so only two padding positions are needed.
        .withColumn(
            "second",
            F.explode(F.expr(f"sequence(2, least(longest + 2, {substring_length}))")),
        )
        .withColumn("first", F.explode(F.sequence(F.lit(1), second_pos - 1)))
        .withColumn(
            "bucket",
            F.xxhash64(
                delete_char(
                    delete_char(substring.cast("binary"), second_pos), first_pos
                )
            ),
        )
        .select("bucket", substring, "name_count", "longest")
        .distinct()
        .withColumns({"is_shared": name_count > 1, "is_crowded": is_oversized})
        .filter("is_shared")
        .select("bucket", substring, "is_crowded")
    )


def find_similar_name_pairs(names_df: DataFrame) -> DataFrame:
    """Return pairs of distinct names within ``MAX_EDIT_DISTANCE``, with their ``edit_count``."""
    candidate_dfs = []
    for iteration in count():
        substring_length = INITIAL_SUBSTRING_LENGTH * 2 ** (iteration // 2)
        text = F.reverse("name") if iteration % 2 else F.col("name")
        names_df = names_df.select(
            "name", F.rpad(text, substring_length, "_").alias("stretch")
        )
        buckets_df = materialize(_build_candidate_buckets(names_df, substring_length))
        bucketed_df = lookup_join(
            names_df,
            buckets_df.filter("not is_crowded"),
            ["stretch"],
            "inner",
            spread_by=["name"],
        ).select("bucket", "name")
        candidate_dfs.append(
            bucketed_df.join(bucketed_df.toDF("bucket", "other"), "bucket").drop(
                "bucket"
            )
        )
        oversized_df = buckets_df.filter("is_crowded").select("stretch")
        if oversized_df.isEmpty():
            break
        names_df = materialize(
            lookup_join(
                names_df,
                oversized_df.distinct(),
                ["stretch"],
                "semi",
                spread_by=["name"],
            )
        )
    pairs_df = reduce(DataFrame.union, candidate_dfs).filter("name < other").distinct()
    distances_df = pairs_df.withColumn(
        "edit_count", F.levenshtein("name", "other", MAX_EDIT_DISTANCE)
    )
    return filter_no_pushdown(distances_df, F.col("edit_count") >= 0)


def normalize_operator_names(dim: DataFrame) -> DataFrame:
    """Return each operator's ``cnpj`` and normalized alphanumeric ``name``, if non-empty."""
    normalized_df = dim.select(
        "cnpj", normalize_alphanumeric(F.col("razao_social")).alias("name")
    )
    return materialize(filter_no_pushdown(normalized_df, F.col("name") != ""))


def similar_operator_names(dim: DataFrame) -> DataFrame:
    """Return all pairs of operators with identical or similar normalized names.

    Matching runs on distinct names, which are expanded to operator pairs only at the end.
    """
    operators_df = normalize_operator_names(dim)
    name_counts_df = operators_df.groupBy("name").count()
    exact_matches_df = name_counts_df.filter("count > 1").selectExpr(
        "name", "name as other", "0 as edit_count"
    )
    pairs_df = find_similar_name_pairs(name_counts_df.select("name")).union(
        exact_matches_df
    )
    repartitioned_df = repartition_if_small(operators_df, "cnpj")
    left_df = lookup_join(
        repartitioned_df, materialize(pairs_df), ["name"], "inner", spread_by=["cnpj"]
    )
    right_df = operators_df.toDF("partner", "other")
    return (
        lookup_join(left_df, right_df, ["other"], "inner", spread_by=["cnpj"])
        .filter("edit_count > 0 or cnpj < partner")
        .select(
            F.least("cnpj", "partner").alias("cnpj_a"),
            F.greatest("cnpj", "partner").alias("cnpj_b"),
            "edit_count",
        )
    )


def namesake_groups(dim: DataFrame) -> DataFrame:
    """Cluster operators transitively linked by identical or similar names, dropping singletons.

    ``group_id`` is the lowest tax ID in the group. The result has one row per operator, whereas the
    pairwise output grows quadratically with the number of operators that share a name.
    """
    operators_df = normalize_operator_names(dim)
    names_df = materialize(
        add_row_number(operators_df.select("name").distinct(), ["name"], "node")
    )
    edges_df = (
        find_similar_name_pairs(names_df.select("name"))
        .join(names_df.toDF("name", "a"), "name")
        .join(names_df.toDF("other", "b"), "other")
    )
    components_df = names_df.join(
        connected_components(edges_df), "node", "left"
    ).select("name", F.coalesce("component", "node").alias("component"))
    members_df = materialize(
        lookup_join(operators_df, components_df, ["name"], spread_by=["cnpj"])
    )
    groups_df = members_df.groupBy("component").agg(
        F.min("cnpj").alias("group_id"),
        F.count("*").alias("operator_count"),
        F.count_distinct("name").alias("spelling_count"),
    )
    multi_operator_groups_df = groups_df.filter(F.col("operator_count") > 1)
    return lookup_join(
        members_df, multi_operator_groups_df, ["component"], "inner", spread_by=["cnpj"]
    ).select("cnpj", "group_id", "operator_count", "spelling_count")
