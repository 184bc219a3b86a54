"""Iterative graph algorithms over (src, dst) edge lists.

State is saved to the shared checkpoint directory, so losing an executor costs at most a few
iterations. Messages to each node are combined map-side before the shuffle.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from shelfmark.operators.skew import salted_lookup_join
from shelfmark.session import get_shuffle_partitions
from shelfmark.shipping import register_module_by_value
from shelfmark.sources.scratch import Checkpoint, materialize

register_module_by_value(__name__)

_STEPS_PER_CHECKPOINT = 5
_EDGES_PER_MERGE = 1_000_000


def pagerank(
    adjacency: DataFrame, damping: float = 0.85, tolerance: float = 5e-4
) -> DataFrame:
    """Compute the PageRank `score` of each `node` to within relative error `tolerance`.

    `adjacency` has one row per node with an array of its `targets`; unknown targets are ignored.

    A node's mass is 1 plus the damped mass from its incoming edges, and its score is its share of
    the total mass. Redistributing the rank of dangling nodes uniformly would only scale all masses
    by the same factor. Masses increase monotonically. Once no mass grows by more than `tolerance`,
    all remaining iterations combined would add less than that fraction to any of them.
    """
    spark = adjacency.sparkSession
    # Numeric ids are cheaper to shuffle. Materialize them so that a retry cannot change them.
    nodes = materialize(
        adjacency.withColumn("number", monotonically_increasing_id()), "nodes"
    )
    edges = nodes.selectExpr("number", "explode(targets) AS node").join(
        nodes.selectExpr("node", "number AS target"), "node"
    )
    # Each group rebuilds one input row's adjacency list. Partition by node to avoid reshuffling.
    links = (
        edges.drop("node")
        .unionByName(nodes.select("number"), allowMissingColumns=True)
        .repartition(get_shuffle_partitions(spark), "number")
        .groupBy("number")
        .agg(collect_list("target").alias("targets"))
        .sortWithinPartitions("number")
        .persist()
    )
    try:
        masses, checkpoint = links.selectExpr("number", "1D AS mass"), None
        while checkpoint is None or (checkpoint.measured["growth"] or 0) > tolerance:
            for _ in range(_STEPS_PER_CHECKPOINT):
                masses = _propagate_mass(masses, links, damping)
            previous_checkpoint = checkpoint
            checkpoint = Checkpoint(
                masses, "masses", growth=F.max("growth"), total=F.sum("mass")
            )
            masses = checkpoint.rows
            if previous_checkpoint:
                previous_checkpoint.discard()
    finally:
        links.unpersist()
    score = col("mass") / checkpoint.measured["total"]
    return nodes.join(masses, "number").select("node", score.alias("score"))


def _propagate_mass(masses: DataFrame, links: DataFrame, damping: float) -> DataFrame:
    """Run one PageRank iteration in one shuffle. Each node first sends itself its previous mass."""
    messages = (
        links.hint("merge")
        .join(masses, "number")
        .selectExpr(
            "mass",
            f"{damping}D * mass / greatest(size(targets), 1) AS share",
            "posexplode(concat(array(number), targets)) AS (place, number)",
        )
    )
    return messages.groupBy("number").agg(
        expr("sum(IF(place = 0, 1, share)) AS mass"),
        expr("sum(IF(place = 0, 1 - mass, share)) AS growth"),
    )


def nearest_sources(sources: DataFrame, edges: DataFrame) -> DataFrame:
    """Find the nearest `source` and its `distance` for each reachable `node` by multi-source BFS.

    Ties go to the smallest source. Edges are shuffled only once, with hub edges salted across all
    partitions. Each node's edges are traversed once, in the hop after the node is first visited.
    """
    num_partitions = get_shuffle_partitions(edges.sparkSession)
    edge_checkpoint = Checkpoint(edges.select("src", "dst"), "edges", size=count("*"))
    # A hub has more edges than the average partition, so there are fewer hubs than partitions.
    out_degrees = edge_checkpoint.rows.groupBy(col("src").alias("node")).count()
    hubs = out_degrees.filter(
        col("count") * num_partitions > edge_checkpoint.measured["size"]
    )
    hubs = broadcast(
        materialize(hubs.select("node", lit(num_partitions).alias("salts")), "hubs")
    )
    salted_edges = (
        edge_checkpoint.rows.join(hubs, col("src") == col("node"), "left")
        .selectExpr(
            "src", "int(pmod(xxhash64(dst), coalesce(salts, 1))) AS salt", "dst"
        )
        .repartition(num_partitions, "src", "salt")
        .sortWithinPartitions("src", "salt")
        .persist()
    )
    try:
        initial_frontier = sources.selectExpr("node", "node AS source", "0 AS distance")
        visited, hops = (
            Checkpoint(initial_frontier, "reached", farthest=F.max("distance")),
            0,
        )
        while visited.measured["farthest"] == hops:
            known = visited.rows
            for _ in range(_STEPS_PER_CHECKPOINT):
                known, hops = (
                    _expand_frontier(known, hops, salted_edges, hubs),
                    hops + 1,
                )
            visited = visited.replaced_by(known)
    finally:
        salted_edges.unpersist()
    edge_checkpoint.discard()
    return visited.rows


def _expand_frontier(
    known: DataFrame, hops: int, salted_edges: DataFrame, hubs: DataFrame
) -> DataFrame:
    """Add the neighbors of nodes at distance `hops`, leaving already visited nodes unchanged."""
    salts_sql = f"IF(distance = {hops}, sequence(0, coalesce(salts, 1) - 1), array(-1))"
    salted_nodes = known.join(hubs, "node", "left").selectExpr(
        "node AS src", "source", "distance", f"explode({salts_sql}) AS salt"
    )
    candidates = salted_nodes.join(
        salted_edges.hint("merge"), ["src", "salt"], "left"
    ).selectExpr(
        "source",
        "distance",
        "posexplode(array_compact(array(src, dst))) AS (step, node)",
    )
    nearest = expr("min(struct(distance + step AS distance, source)) AS best")
    return (
        candidates.groupBy("node")
        .agg(nearest)
        .select("node", "best.source", "best.distance")
    )


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each `node` with its `component` (the smallest node id in it) and component `size`."""
    initial_roots = nodes.selectExpr("node", "node AS root")
    roots = materialize(
        _replace_with_roots(initial_roots, "root", component_roots(edges)), "roots"
    )
    components = roots.groupBy("root").agg(
        F.min("node").alias("component"), count("*").alias("size")
    )
    return salted_lookup_join(roots, components, "root", spread_by="node").drop("root")


def component_roots(edges: DataFrame) -> DataFrame:
    """Map each `node` to its component's `root`. A node missing from the result is its own root.

    Each pass merges every node into its minimum-hash neighbor and rewrites the edges between the
    merged nodes. Reseeding the hash on each pass shrinks any graph, including long chains, by a
    constant factor in expectation (Boegeholz, Brand and Todor, "In-database connected component
    analysis", 2020). Iteration stops when the remaining edges fit in one bounded chunk.
    """
    merge_maps = []
    graph = Checkpoint(
        _contract_to_stars(edges.filter("src <> dst"), 0), "edges", size=count("*")
    )
    while graph.measured["size"] > _EDGES_PER_MERGE:
        seed = len(merge_maps)
        candidates = graph.rows.selectExpr(
            "explode(array(src, dst)) AS node", "dst AS root"
        )
        min_hash_root = F.min(struct(xxhash64("root", lit(seed)), "root"))["root"]
        merge_maps.append(
            Checkpoint(
                candidates.groupBy("node").agg(min_hash_root.alias("root")), "merges"
            )
        )
        edges = _replace_with_roots(
            _replace_with_roots(graph.rows, "src", merge_maps[-1].rows),
            "dst",
            merge_maps[-1].rows,
        )
        graph = graph.replaced_by(
            _contract_to_stars(edges.filter("src <> dst").distinct(), seed + 1)
        )

    # Later passes are smaller, so compose the merge mappings in reverse order.
    roots = graph.replaced_by(
        _contract_to_stars(graph.rows.coalesce(1), 0).toDF("node", "root")
    )
    for merge_map in reversed(merge_maps):
        roots = roots.replaced_by(
            _replace_with_roots(merge_map.rows, "root", roots.rows)
        )
        merge_map.discard()
    return roots.rows


def _replace_with_roots(
    rows: DataFrame, column: str, merge_map: DataFrame
) -> DataFrame:
    """Replace the nodes in `column` with the roots they were merged into."""
    lookup = merge_map.select(col("node").alias(column), col("root").alias("_root"))
    remapped = rows.join(lookup, column, "left").withColumn(
        column, coalesce("_root", column)
    )
    return remapped.select(*rows.columns)


def _contract_to_stars(edges: DataFrame, seed: int) -> DataFrame:
    """Contract each partition's edges into star graphs, preserving connectivity.

    Within each bounded chunk of edges, every node is linked to the minimum-hash node of its local
    component. This removes most edges before any shuffle and reduces the number of passes.
    """
    edge_pairs = edges.select("src", "dst")
    hash_columns = {
        f"hash_{endpoint}": xxhash64(endpoint, lit(seed))
        for endpoint in edge_pairs.columns
    }
    return edge_pairs.withColumns(hash_columns).mapInArrow(
        _contract_edge_batches, edge_pairs.schema
    )


def _contract_edge_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    chunk, num_edges = [], 0
    for batch in batches:
        chunk.append(batch)
        num_edges += len(batch)
        if num_edges >= _EDGES_PER_MERGE:
            yield _contract_edge_chunk(chunk)
            chunk, num_edges = [], 0
    if num_edges:
        yield _contract_edge_chunk(chunk)


def _contract_edge_chunk(chunk: list[pa.RecordBatch]) -> pa.RecordBatch:
    def concat_endpoints(prefix: str) -> pa.Array:
        return pa.concat_arrays(
            [batch[prefix + endpoint] for endpoint in ("src", "dst") for batch in chunk]
        )

    endpoints = concat_endpoints("").dictionary_encode()
    codes = endpoints.indices.to_numpy()
    hashes = np.empty(len(endpoints.dictionary), np.int64)
    hashes[codes] = concat_endpoints("hash_").to_numpy()
    hash_order = np.argsort(hashes)
    roots = min_component_labels(
        *np.split(np.argsort(hash_order)[codes], 2), size=len(hash_order)
    )
    (leaves,) = np.nonzero(roots != np.arange(len(roots)))
    node_ids = endpoints.dictionary.take(hash_order)
    return pa.record_batch(
        {"src": node_ids.take(leaves), "dst": node_ids.take(roots[leaves])}
    )


def min_component_labels(src: np.ndarray, dst: np.ndarray, size: int) -> np.ndarray:
    """Label each node in `range(size)` with the smallest node in its connected component."""
    roots = np.arange(size)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(roots[roots], roots):
            roots = roots[roots]
        roots_differ = roots[src] != roots[dst]
        src = roots[src[roots_differ]]
        dst = roots[dst[roots_differ]]
    return roots
