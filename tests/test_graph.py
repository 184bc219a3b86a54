"""Tests for graph algorithms on difficult topologies: chains, cycles and hubs."""

import re
from itertools import combinations, pairwise
from random import Random

import pytest

from shelfmark.operators import graph
from shelfmark.operators.pairs import explode_pairs
from shelfmark.plans.networks import citation_pagerank
from shelfmark.session import clone_session
from tests.plain import graphs
from tests.support import assert_same_rows, get_physical_plan, watching_writes


def create_graph_dfs(spark, nodes, edges):
    return (
        spark.createDataFrame([(node,) for node in nodes], "node bigint"),
        spark.createDataFrame(edges, "src bigint, dst bigint"),
    )


def test_citation_pagerank_is_within_tolerance(spark, tables):
    scores = dict(citation_pagerank(spark, tables.data_dir).collect())
    assert scores == pytest.approx(graphs.pagerank(tables.cites), rel=1e-3)


def test_pagerank_with_cyclic_rank_sink(spark):
    adjacency = {0: [1], 1: [0], 2: [], **{node: [0] for node in range(3, 12)}}
    rows = [(node, [*targets, 99]) for node, targets in adjacency.items()]
    scores_df = graph.pagerank(
        spark.createDataFrame(rows, "node bigint, targets array<bigint>")
    )
    assert dict(scores_df.collect()) == pytest.approx(
        graphs.pagerank(adjacency), rel=5e-4
    )


def test_connected_components_with_small_edge_batches(spark, monkeypatch):
    monkeypatch.setattr(graph, "_EDGES_PER_MERGE", 5)
    spark = clone_session(spark, {"spark.sql.execution.arrow.maxBytesPerBatch": "1"})
    rng = Random(0)
    chain = list(pairwise(rng.sample(range(400), 400)))
    hub = [(400, leaf) for leaf in range(400, 600)]
    sparse = [(rng.randrange(600, 900), rng.randrange(600, 900)) for _ in range(150)]
    edges = rng.sample(chain + hub + sparse, len(chain + hub + sparse))
    result_df = graph.connected_components(*create_graph_dfs(spark, range(900), edges))
    assert_same_rows(result_df.collect(), graphs.components(range(900), edges))


def test_connected_components_without_edges(spark):
    result_df = graph.connected_components(*create_graph_dfs(spark, [1, 2], []))
    assert_same_rows(result_df.collect(), [(1, 1, 1), (2, 2, 1)])


def test_nearest_sources_along_a_long_cycle_with_a_tie(spark):
    edges = [(21, 1), (20, 1), *pairwise(range(1, 9)), (8, 1), (8, 21), (30, 1)]
    result_df = graph.nearest_sources(*create_graph_dfs(spark, [20, 21], edges))
    expected = [(20, 20, 0), (21, 21, 0), *((node, 20, node) for node in range(1, 9))]
    assert_same_rows(result_df.collect(), expected)


def test_nearest_sources_batches_hops_per_checkpoint_without_shuffling_edges(spark):
    hub = [(18, leaf) for leaf in range(100, 200)]
    plans = []
    with watching_writes(lambda df: plans.append(get_physical_plan(df))):
        result_df = graph.nearest_sources(
            *create_graph_dfs(spark, [0], [*pairwise(range(19)), *hub])
        )
    expected = {node: min(node, 19) for node in (*range(19), *range(100, 200))}
    assert dict(result_df.select("node", "distance").collect()) == expected
    assert len(plans) == 3 + 20 // 5
    assert "InMemoryTableScan" in plans[-1]
    assert not re.search(r"Exchange.*\n(.*Filter.*\n)?.*InMemoryTableScan", plans[-1])


def test_explode_pairs_emits_each_pair_once_across_tiles(spark):
    rows = [
        (size, Random(size).sample(range(size), size))
        for size in (0, 1, 2, 4, 5, 8, 23)
    ]
    df = spark.createDataFrame([*rows, (-1, None)], "tag bigint, items array<bigint>")
    expected = [
        (*pair, size) for size, _ in rows for pair in combinations(range(size), 2)
    ]
    assert_same_rows(explode_pairs(df, "items", tile_size=4).collect(), expected)
