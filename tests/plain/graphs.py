"""Reference implementations of standard graph algorithms."""

import numpy as np

from tests.plain.values import group_by_key


def components(nodes, groups):
    """Yield (node, smallest node in component, component size), treating each group as connected."""
    groups_by_node = group_by_key(
        (node, group_id) for group_id, group in enumerate(groups) for node in group
    )
    visited_nodes, visited_groups = set(), set()
    for start in sorted(nodes):
        component = [] if start in visited_nodes else [start]
        visited_nodes.add(start)
        for node in component:
            for group_id in set(groups_by_node[node]) - visited_groups:
                visited_groups.add(group_id)
                component += set(groups[group_id]) - visited_nodes
                visited_nodes.update(groups[group_id])
        yield from ((node, start, len(component)) for node in component)


def pagerank(adjacency):
    """Return PageRank scores, using enough power iterations to converge within test tolerances."""
    node_index = {node: i for i, node in enumerate(adjacency)}
    edges = [
        (node_index[src], node_index[dst])
        for src in adjacency
        for dst in adjacency[src]
    ]
    src, dst = np.array(edges, dtype=int).reshape(-1, 2).T
    num_nodes = len(node_index)
    out_degree = np.bincount(src, minlength=num_nodes)
    scores = np.full(num_nodes, 1 / num_nodes)
    for _ in range(200):
        contributions = np.bincount(dst, scores[src] / out_degree[src], num_nodes)
        scores = 0.15 / num_nodes + 0.85 * (
            contributions + scores[out_degree == 0].sum() / num_nodes
        )
    return dict(zip(node_index, scores))
