"""Archive discovery in the stored directory listings of download portals.

The crawl repeatedly joins a frontier to the link table, so all portals are traversed at once.
"""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterbook.core.columns import filter_no_pushdown
from quarterbook.core.graphs import find_nearest_sources
from quarterbook.core.ordering import top_k_per_group
from quarterbook.core.sizing import repartition_if_small
from quarterbook.core.storage import materialize
from quarterbook.functions import links as markup
from quarterbook.functions.periods import parse_archive_period, extract_int

# Maximum crawl depth below a year directory.
MAX_DEPTH = 2


def extract_page_links(pages_df: DataFrame) -> DataFrame:
    """Extract the links used by the crawl, with their resolved URL and position on the page.

    ``kind`` is null for links excluded from listings: current or parent directory links, sort order
    links and root-relative links. ``folder_year`` is set for root page links that name a year,
    whether or not they are excluded.
    """
    href = F.col("href")
    raw_links_df = (
        repartition_if_small(pages_df, "url")
        .select(
            F.col("url").alias("page_url"),
            "is_root",
            markup.split_url(F.col("url")).alias("base"),
            "html",
        )
        .select(
            "*",
            F.posexplode(markup.extract_href_attributes(F.col("html"))).alias(
                "index", "href"
            ),
        )
    )
    decoded_df = raw_links_df.withColumn(
        "href", markup.extract_attribute_value(href)
    ).withColumn("href", markup.decode_entities(href))
    kind = (
        F.when(href.rlike(r"\A(?:\.\.?/\z|[?/])"), F.lit(None))
        .when(href.rlike(r"(?i)\.zip\z"), "archive")
        .when(href.endswith("/"), "directory")
        .otherwise("ignored")
    )
    year = F.when(F.col("is_root"), extract_int(href, r"\A/*(\d{4})/*\z"))
    classified_df = decoded_df.withColumns({"kind": kind, "folder_year": year})
    filtered_df = filter_no_pushdown(
        classified_df, F.expr("kind is not null or folder_year is not null")
    )
    return filtered_df.withColumn("link", markup.split_url(href)).select(
        "page_url",
        (F.col("index") + 1).alias("link_no"),
        "href",
        markup.resolve_url(F.col("base"), F.col("link")).alias("target_url"),
        "kind",
        "folder_year",
    )


def listing_links(pages_df: DataFrame) -> DataFrame:
    """Return one row per listing link, classified as archive, directory or ignored."""
    return filter_no_pushdown(
        extract_page_links(pages_df), F.col("kind").isNotNull()
    ).drop("folder_year")


def filter_year_links(links_df: DataFrame) -> DataFrame:
    """Filter ``extract_page_links`` output to links from a root page to a year directory."""
    return links_df.filter(F.col("folder_year").isNotNull()).select(
        F.col("page_url").alias("root_url"),
        "link_no",
        F.col("folder_year").alias("year"),
        F.col("target_url").alias("url"),
    )


def latest_years(links_df: DataFrame, n: int = 3) -> DataFrame:
    """Return the ``n`` most recent year links per root, with their rank in ``recency``."""
    order_by = [F.desc("year"), "link_no"]
    return top_k_per_group(
        filter_year_links(links_df), ["root_url"], order_by, n, "recency"
    )


def with_archive_period(df: DataFrame, column: str = "filename") -> DataFrame:
    """Add ``year`` and ``quarter`` parsed from the archive name, or null if it has no period."""
    year, quarter = parse_archive_period(F.col(column))
    return df.withColumns({"year": year, "quarter": quarter})


def _crawl(
    links_df: DataFrame,
    seed_df: DataFrame,
    reduce_frontier: Callable[[DataFrame], DataFrame],
    max_depth: int,
) -> DataFrame:
    """Return the dated archive links on all pages up to ``max_depth`` levels below ``seed_df``.

    A frontier has ``root_url``, ``page_url`` and the ``link_no`` of the incoming link. Duplicate
    links and cycles multiply the paths to a page, so before each expansion ``reduce_frontier``
    reduces the frontier to the few rows per root and page that the caller needs.
    """
    directories_df = links_df.filter(F.col("kind") == "directory").select(
        "page_url", "link_no", "target_url"
    )
    archives_df = links_df.filter(F.col("kind") == "archive").select(
        "page_url",
        "link_no",
        F.col("href").alias("filename"),
        F.col("target_url").alias("url"),
    )
    frontier_df = reduce_frontier(seed_df)
    visited_dfs = [frontier_df.withColumn("depth", F.lit(0))]
    for depth in range(1, max_depth + 1):
        expanded_df = frontier_df.join(directories_df, "page_url").drop("page_url")
        frontier_df = reduce_frontier(
            expanded_df.withColumnRenamed("target_url", "page_url")
        )
        visited_dfs.append(frontier_df.withColumn("depth", F.lit(depth)))
    dated_archives_df = filter_no_pushdown(
        with_archive_period(archives_df), F.col("year").isNotNull()
    )
    return reduce(DataFrame.unionByName, visited_dfs).join(
        dated_archives_df, "page_url"
    )


def _crawl_year_folders(pages_df: DataFrame, max_depth: int) -> DataFrame:
    """Return the archives under all year links, with the number of paths to each in ``chains``."""

    def count_paths(frontier_df: DataFrame) -> DataFrame:
        return frontier_df.groupBy("root_url", "page_url").agg(
            F.sum("chains").alias("chains")
        )

    links_df = materialize(extract_page_links(pages_df))
    seed_df = filter_year_links(links_df).selectExpr(
        "root_url", "url as page_url", "1 as chains"
    )
    return _crawl(links_df, seed_df, count_paths, max_depth)


def archive_manifest(pages_df: DataFrame, max_depth: int = MAX_DEPTH) -> DataFrame:
    """List the dated archives under the year directories, with one row per path to each archive."""
    return (
        _crawl_year_folders(pages_df, max_depth)
        .withColumn("chain", F.explode(F.sequence(F.lit(1), "chains")))
        .select("root_url", "depth", "year", "quarter", "filename", "url")
    )


def pending_archives(
    pages_df: DataFrame, landed_df: DataFrame, max_depth: int = MAX_DEPTH
) -> DataFrame:
    """Return the manifest file names that have no matching ``archive_name`` in ``landed_df``."""
    return (
        _crawl_year_folders(pages_df, max_depth)
        .groupBy("filename")
        .agg(
            F.min("year").alias("year"),
            F.min("quarter").alias("quarter"),
            F.min("url").alias("url"),
            F.sum("chains").alias("times_listed"),
        )
        .join(
            landed_df.select(F.col("archive_name").alias("filename")),
            "filename",
            "anti",
        )
    )


def select_latest_archives(
    pages_df: DataFrame,
    landed_df: DataFrame,
    n: int = 3,
    num_years: int = 3,
    max_depth: int = MAX_DEPTH,
) -> DataFrame:
    """Return each portal's ``n`` most recent archives from its latest ``num_years`` directories.

    Within a quarter, the archive visited later in depth-first order ranks higher. Sorting by the
    path of link numbers (``trail``) reproduces that order without a sequential traversal. Only the
    last ``n`` paths to a page can reach the top ``n``, so the rest are pruned.
    """
    extended_path = F.array_append("trail", F.col("link_no"))

    def prune_paths(frontier_df: DataFrame) -> DataFrame:
        paths_df = frontier_df.select(
            "root_url", "page_url", extended_path.alias("trail")
        )
        last_paths_df = top_k_per_group(
            paths_df, ["root_url", "page_url"], [F.desc("trail")], n
        )
        return last_paths_df.drop("rank_no")

    links_df = materialize(extract_page_links(pages_df))
    seed_df = latest_years(links_df, num_years).selectExpr(
        "root_url",
        "url as page_url",
        "cast(array() as array<int>) as trail",
        "recency as link_no",
    )
    archives_df = _crawl(links_df, seed_df, prune_paths, max_depth).withColumn(
        "trail", extended_path
    )
    recency_order = [F.desc("year"), F.desc("quarter"), F.desc("trail")]
    landed_names_df = landed_df.selectExpr(
        "archive_name as filename", "true as already_landed"
    )
    return (
        top_k_per_group(archives_df, ["root_url"], recency_order, n, "recency")
        .join(landed_names_df, "filename", "left")
        .fillna({"already_landed": False})
        .select(
            "root_url",
            "recency",
            "year",
            "quarter",
            "filename",
            "url",
            "already_landed",
        )
    )


def portal_reachability(pages_df: DataFrame) -> DataFrame:
    """Return each page's distance from the nearest root (no depth limit) and archive link count."""
    links_df = materialize(extract_page_links(pages_df))
    edges_df = links_df.filter(
        "kind = 'directory' or folder_year is not null"
    ).selectExpr("page_url as node", "target_url as target")
    roots_df = pages_df.filter("is_root").selectExpr("url as node")
    nearest_roots_df = find_nearest_sources(edges_df, roots_df).selectExpr(
        "node as url", "hops", "source as root_url"
    )
    archive_counts_df = (
        links_df.filter(F.col("kind") == "archive")
        .groupBy(F.col("page_url").alias("url"))
        .agg(F.count("*").alias("archive_count"))
    )
    return (
        pages_df.select("url")
        .join(nearest_roots_df, "url", "left")
        .join(archive_counts_df, "url", "left")
        .fillna({"archive_count": 0})
    )
