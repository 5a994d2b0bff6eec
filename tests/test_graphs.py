"""Tests for connected components and shortest paths on chain, star and ring graphs."""

import random

from pyspark.sql import functions as F

from quarterbook.core import graphs
from quarterbook.plans.companies import operator_identity_groups
from tests.support import assert_rows, override_spark_conf, make_tax_id, write_tables


def test_connected_components_span_small_arrow_batches(spark, without_broadcasts):
    nodes = random.Random(8).sample(range(-(10**6), 10**6), 900)
    components = [nodes[:500], nodes[500:890], *zip(nodes[890::2], nodes[891::2])]
    chain, star, *pairs = components
    edges = [
        *zip(chain, chain[1:]),
        *((leaf, star[0]) for leaf in star),
        *pairs,
        *pairs,
    ]
    edges_df = spark.createDataFrame([*edges, (None, nodes[0])], "a long, b long")
    with override_spark_conf(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}
    ):
        labels_df = graphs.connected_components(edges_df)
    actual_df = (
        labels_df.groupBy("component")
        .agg(F.sort_array(F.collect_list("node")))
        .drop("component")
    )
    assert_rows(actual_df, [(sorted(component),) for component in components])


def test_long_chain_and_large_star_each_form_one_identity_group(spark, tmp_path):
    ids = random.Random(4).sample(range(5000), 3000)
    chain = [(ids[n], f"r{n // 2}", make_tax_id((n + 1) // 2 + 1)) for n in range(2000)]
    star = [(ids[n], f"s{n}", make_tax_id(9999)) for n in range(2000, 3000)]
    write_tables(
        tmp_path, {"operator_registry": [(*row, *[None] * 6) for row in chain + star]}
    )
    groups_df = operator_identity_groups(spark, tmp_path).drop("entry_id")
    expected = [(min(ids[:2000]), 2000, 1001)] * 2000 + [
        (min(ids[2000:]), 1000, 1)
    ] * 1000
    assert_rows(groups_df, expected)


def test_finds_nearest_source_in_ring_graph(spark):
    ring = [(n, (n + step) % 40) for n in range(40) for step in (1, 39)]
    edges_df = spark.createDataFrame(ring, "node int, target int")
    sources_df = spark.createDataFrame([(0,), (20,)], "node int")
    expected = [(n, *min((min(n, 40 - n), 0), (abs(n - 20), 20))) for n in range(40)]
    assert_rows(
        graphs.find_nearest_sources(edges_df, sources_df).select(
            "node", "hops", "source"
        ),
        expected,
    )
