"""Jobs that discover archives to download from stored portal listing pages."""

from pyspark.sql import DataFrame, SparkSession

from quarterbook.operators import portals
from quarterbook.plans.outputs import resolve_output_folder
from quarterbook.plans.stages import write_archive_selection
from quarterbook.sources.archives import read_archives
from quarterbook.sources.delimited import Paths
from quarterbook.sources.tables import read_table


def _read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "listing_pages")


def listing_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract, resolve and classify the links in the stored listing pages, one row per link.

    Each link is classified as ``archive``, ``directory`` or ``ignored``. Navigation links, such as
    parent directory or sort order links, are excluded but still counted in the ``link_no``
    numbering.
    """
    return portals.listing_links(_read_pages(spark, data_dir))


def latest_years(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Return each portal's ``n`` latest year directories, to help detect stale portals."""
    return portals.latest_years(
        portals.extract_page_links(_read_pages(spark, data_dir).filter("is_root")), n
    )


def archive_manifest(
    spark: SparkSession, data_dir: str, max_depth: int = portals.MAX_DEPTH
) -> DataFrame:
    """List every dated archive reachable from the portals' year directories.

    Crawls up to ``max_depth`` levels below each year directory and parses the year and quarter from
    the archive name. An archive appears once for each link path that leads to it.
    """
    return portals.archive_manifest(_read_pages(spark, data_dir), max_depth)


def collect_latest_archives(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    archives_path: Paths | None = None,
    n: int = 3,
) -> DataFrame:
    """Find each portal's latest archives and list those not yet landed in ``to_fetch.csv``.

    This is the first step of a quarterly run. It looks in a portal's three latest year folders and
    keeps the ``n`` archives with the latest quarter, numbered in ``recency``. An archive has landed
    if one of exactly its name has.
    """
    downloaded_df = read_archives(spark, data_dir, archives_path)
    output_dir = resolve_output_folder(spark, out_dir, "collect_latest_archives")
    return write_archive_selection(
        _read_pages(spark, data_dir), downloaded_df, output_dir, n
    )


def pending_archives(
    spark: SparkSession, data_dir: str, archives_path: Paths | None = None
) -> DataFrame:
    """List the archives to backfill: those available on the portals but not yet downloaded.

    Returns one row per file name, with a download URL and the number of times it is listed. Only
    names are compared, so a corrupt file still counts as downloaded.
    """
    downloaded_df = read_archives(spark, data_dir, archives_path)
    return portals.pending_archives(_read_pages(spark, data_dir), downloaded_df)


def portal_reachability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each page's distance from a root page, to show what the depth-limited crawl misses.

    There is no depth limit. ``hops`` and ``root_url`` are null for pages that are unreachable
    through directory links. ``archive_count`` is the number of archive links on the page.
    """
    return portals.portal_reachability(_read_pages(spark, data_dir))
