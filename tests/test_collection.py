"""Test link extraction and crawling against a reference HTML parser and recursive crawler.

All pages are synthetic.
"""

from collections import defaultdict

import pytest

from quarterbook.operators.portals import listing_links
from quarterbook.plans import collection
from quarterbook.schemas import TABLE_SCHEMAS
from tests import brute_force
from tests.support import assert_rows, read_exported_rows, read_table_rows

# URL resolution examples from RFC 3986, section 5.4, excluding those the listing parser skips.
RESOLVED_URLS = {
    "g:h": "g:h",
    "g": "http://a/b/c/g",
    "./g": "http://a/b/c/g",
    "g/": "http://a/b/c/g/",
    "g?y": "http://a/b/c/g?y",
    "#s": "http://a/b/c/d;p?q#s",
    ";x": "http://a/b/c/;x",
    "g;x?y#s": "http://a/b/c/g;x?y#s",
    "": "http://a/b/c/d;p?q",
    ".": "http://a/b/c/",
    "..": "http://a/b/",
    "../..": "http://a/",
    "../../g": "http://a/g",
    "../../../../g": "http://a/g",
    "g.": "http://a/b/c/g.",
    "..g": "http://a/b/c/..g",
    "./../g": "http://a/b/g",
    "./g/.": "http://a/b/c/g/",
    "g/../h": "http://a/b/c/h",
    "g?y/../x": "http://a/b/c/g?y/../x",
    "g#s/../x": "http://a/b/c/g#s/../x",
    "http:g": "http:g",
}


@pytest.fixture
def portals(data_dir):
    return brute_force.PortalCrawler(read_table_rows(data_dir, "listing_pages"))


@pytest.fixture
def landed(data_dir):
    return {name for name, _, _ in read_table_rows(data_dir, "filing_archives")}


def expected_manifest(crawler):
    return [
        (root, *archive)
        for root in crawler.roots
        for _, url in crawler.years[root]
        for archive in crawler.finds(url)
    ]


def extract_links_from_html(spark, html):
    page_rows = [("http://a/b/c/d;p?q", False, html)]
    return listing_links(
        spark.createDataFrame(page_rows, TABLE_SCHEMAS["listing_pages"])
    )


def test_listing_links(spark, data_dir, portals):
    expected = [(url, *link) for url, links in portals.links.items() for link in links]
    assert_rows(collection.listing_links(spark, data_dir), expected)


def test_latest_years(spark, data_dir, portals):
    expected = [
        (root, *link, recency)
        for root in portals.roots
        for recency, link in enumerate(
            sorted(portals.years[root], key=lambda y: -y[0])[:3], 1
        )
    ]
    assert_rows(collection.latest_years(spark, data_dir).drop("link_no"), expected)


def test_archive_manifest(spark, data_dir, portals):
    assert_rows(
        collection.archive_manifest(spark, data_dir), expected_manifest(portals)
    )


def test_pending_archives(spark, data_dir, portals, landed):
    urls_by_archive = defaultdict(list)
    for _, _, year, quarter, filename, url in expected_manifest(portals):
        if filename not in landed:
            urls_by_archive[filename, year, quarter].append(url)
    expected = [
        (*archive, min(urls), len(urls)) for archive, urls in urls_by_archive.items()
    ]
    assert_rows(collection.pending_archives(spark, data_dir), expected)


def test_collect_latest_archives(spark, data_dir, portals, landed, tmp_path):
    expected = []
    for root in portals.roots:
        years = sorted(portals.years[root], key=lambda link: -link[0])[:3]
        archives = [archive[1:] for _, url in years for archive in portals.finds(url)]
        latest = sorted(
            reversed(archives), key=lambda archive: (-archive[0], -archive[1])
        )[:3]
        expected += [
            (root, rank, *archive, archive[2] in landed)
            for rank, archive in enumerate(latest, 1)
        ]
    assert_rows(collection.collect_latest_archives(spark, data_dir, tmp_path), expected)
    to_fetch = sorted(
        row["url"] for row in read_exported_rows(tmp_path / "to_fetch.csv")
    )
    assert to_fetch == sorted(url for *_, url, is_landed in expected if not is_landed)


def test_portal_reachability(spark, data_dir, portals):
    nearest_roots = portals.nearest_roots()
    expected = []
    for url, _, _ in read_table_rows(data_dir, "listing_pages"):
        link_types = [link_type for *_, link_type in portals.links[url]]
        expected.append(
            (url, *nearest_roots.get(url, (None, None)), link_types.count("archive"))
        )
    assert_rows(collection.portal_reachability(spark, data_dir), expected)


def test_url_resolution_follows_rfc_3986(spark):
    links_df = extract_links_from_html(
        spark, "".join(f'<a href="{href}">' for href in RESOLVED_URLS)
    )
    assert_rows(links_df.select("href", "target_url"), RESOLVED_URLS.items())


def test_link_extraction_follows_html_spec(spark):
    html = """
        <a name=top><abbr href="no"><area href="no"><link href="no"><a data-href="no" hreflang=pt>
        <a title='href="no"' href=bare/><a title="a > b" href='single "q"'><a\nHREF\n=\n"lines">
        <img alt="<a href='no'>"><!-- <a href="no"> -- > <a href="no"> --><a href="after comment">
        <script>write("<a href='no'>")</script><style>/* <a href="no"> */</style> 1 < 2
        <a href="a&amp;b&#47;&#x2F;&eacute;&sol;&amp;amp;&unknown;"><a href="x?a=1&copy=2">
        <a href="first" href="second"><a href><a href=""><a/href=slash><a class="x"href="tight"/>
    """
    expected = [
        "bare/",
        'single "q"',
        "lines",
        "after comment",
        "a&b//é/&amp;&unknown;",
    ]
    expected += ["x?a=1&copy=2", "first", "", "", "slash", "tight"]
    assert_rows(
        extract_links_from_html(spark, html).select("link_no", "href"),
        enumerate(expected, 1),
    )


def test_extracts_all_links_from_very_large_page(spark):
    html = "<!--" + "x-" * 500_000 + "-->" + "<p " + "a=b " * 50_000 + ">"
    html += "<a href=f.zip>" * 50_000
    assert extract_links_from_html(spark, html).count() == 50_000
