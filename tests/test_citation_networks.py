"""Tests for citation network metrics: edge cases, reference list sizes and shuffle volume.

All works and their malformed reference lists are synthetic test data.
"""

import json
import random
from math import comb
from types import SimpleNamespace
from unittest.mock import patch

import pytest

from shelfmark.operators import networks
from shelfmark.operators.networks import cocitation_pairs, work_disruption
from shelfmark.operators.pairs import TILE_SIZE, find_shared_items
from shelfmark.session import clone_session
from shelfmark.sources.frames import create_local_df
from tests.plain import networks as plain
from tests.support import assert_same_rows, collect_sorted_rows, watching_writes

EDGE_CASE_WORKS = [
    ("a", "2", '["b", "c", "c", "a", null, "unknown", ""]'),
    ("a", "2", '["b", "c", "c", "a", null, "unknown", ""]'),
    ("a", "1", '["d", "e"]'),
    ("b", None, '["a", "c", "unknown", ""]'),
    ("c", "1", '["d", "unknown"]'),
    ("d", "1", '["unknown"]'),
    ("e", "1", None),
    ("f", "1", '["a", "b"'),
    ("g", "1", "[]"),
    ("h", "1", "[null]"),
    ("", "1", '["e", "f", "g", "h"]'),
    (None, "1", '["a", "b", "c"]'),
]


def create_works_df(spark, rows):
    return create_local_df(spark, rows, id=str, updated_date=str, referenced_works=str)


def build_citation_network(spark, references):
    """Build a works DataFrame from adjacency lists, plus the same graph for brute-force checks."""
    cites = {str(work): set(map(str, refs)) for work, refs in enumerate(references)}
    citers = {
        work: {citer for citer in cites if work in cites[citer]} for work in cites
    }
    works_df = create_works_df(
        spark, [(work, "1", json.dumps(sorted(cites[work]))) for work in cites]
    )
    return works_df, SimpleNamespace(cites=cites, citers=citers)


def generate_random_references(lengths):
    """Generate a random reference list of each given length, excluding self-citations."""
    rng, num_works = random.Random(7), len(lengths)
    return [
        [
            (work + offset) % num_works
            for offset in rng.sample(range(1, num_works), length)
        ]
        for work, length in enumerate(lengths)
    ]


@pytest.fixture
def shuffling_spark(spark):
    """Return a session without auto-broadcast or AQE, so joins shuffle and plans stay fixed."""
    settings = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    return clone_session(spark, settings)


def count_shuffled_rows(operator, works_df):
    """Return the total number of shuffle records written by an operator."""
    counts = []

    def collect_shuffle_metrics(plan):
        if plan.nodeName() == "Exchange":
            counts.append(plan.metrics().apply("shuffleRecordsWritten").value())
        for i in range(plan.children().size()):
            collect_shuffle_metrics(plan.children().apply(i))

    def execute_and_measure(df):
        df._jdf.queryExecution().toRdd().count()
        collect_shuffle_metrics(df._jdf.queryExecution().executedPlan())

    with watching_writes(execute_and_measure):
        execute_and_measure(operator(works_df))
    return sum(counts)


def test_disruption_handles_edge_cases(spark):
    expected = [("", 2, 0, 1.0), ("a", 0, 1, -1.0), ("b", 0, 1, -1.0), ("c", 2, 0, 1.0)]
    assert (
        collect_sorted_rows(work_disruption(create_works_df(spark, EDGE_CASE_WORKS)))
        == expected
    )
    assert collect_sorted_rows(work_disruption(create_works_df(spark, []))) == []


def test_disruption_handles_short_and_long_reference_lists(spark):
    lengths = [0, 1, 2, 5, 20] * 80 + [TILE_SIZE, TILE_SIZE + 1, 2 * TILE_SIZE] * 4
    works_df, tables = build_citation_network(
        spark, generate_random_references(lengths)
    )
    assert_same_rows(work_disruption(works_df).collect(), plain.work_disruption(tables))


def test_disruption_shuffles_bounded_rows_per_citation(shuffling_spark):
    # Even IDs cite only odd IDs and vice versa, so no work shares a reference with a citing work.
    references = [
        [(work + offset) % 200 for offset in range(1, 80, 2)] for work in range(200)
    ]
    works_df, _ = build_citation_network(shuffling_spark, references)
    assert count_shuffled_rows(work_disruption, works_df) < 5 * sum(
        map(len, references)
    )


@pytest.mark.parametrize("carry_up_to", [0, 2, 10])
def test_shared_items_are_independent_of_list_size_threshold(spark, carry_up_to):
    items = [
        None,
        [],
        [1],
        [None, 1],
        [2, None],
        [1, 2, 3],
        [3, None, 4],
        [5, 6, 7],
        [1, 3, 4, 5],
    ]
    items_by_node = dict(enumerate(items))
    nodes = [*items_by_node, 5, 99, None]
    pairs = [(a, b) for a in nodes for b in nodes]
    actual_df = find_shared_items(
        spark.createDataFrame(pairs, "a long, b long"),
        spark.createDataFrame(
            [*items_by_node.items(), (None, [1])], "node long, items array<long>"
        ),
        carry_up_to,
    )
    item_sets = {node: set(items_by_node.get(node) or ()) - {None} for node in nodes}
    assert_same_rows(
        actual_df.collect(),
        [(a, b, x) for a, b in pairs for x in item_sets[a] & item_sets[b]],
    )


def test_cocitation_handles_edge_cases(spark):
    assert collect_sorted_rows(
        cocitation_pairs(create_works_df(spark, EDGE_CASE_WORKS))
    ) == [("", "c", 2, 1.0)]
    assert collect_sorted_rows(cocitation_pairs(create_works_df(spark, []))) == []


def test_cocitation_handles_skewed_citation_counts_and_list_sizes(spark):
    references = generate_random_references(
        [0, 1, 2, 5, 20] * 80 + [TILE_SIZE, 2 * TILE_SIZE] * 2
    )
    for work in range(10, len(references)):
        references[work] += [cited for cited in range(1, 7) if work % cited == 0]
    works_df, tables = build_citation_network(spark, references)
    assert_same_rows(
        cocitation_pairs(works_df).collect(), plain.cocitation_pairs(tables)
    )


def test_cocitation_candidates_are_shuffled_once(shuffling_spark):
    references = generate_random_references([100] * 100 + [0] * 1900)
    works_df, _ = build_citation_network(shuffling_spark, references)
    num_pairs = sum(comb(len(refs), 2) for refs in references)
    assert count_shuffled_rows(cocitation_pairs, works_df) < num_pairs


def test_popular_work_pairs_are_aggregated_before_shuffle(shuffling_spark):
    works_df, _ = build_citation_network(shuffling_spark, [[]] * 60 + [range(60)] * 500)
    assert count_shuffled_rows(cocitation_pairs, works_df) < 500 * comb(60, 2) / 4


def test_popular_work_in_large_list_does_not_cause_skew(spark):
    references = [
        [*refs, *range(2000, 2004)] for refs in generate_random_references([5] * 2000)
    ]
    works_df, tables = build_citation_network(
        spark, [*references, [], [], [], [], range(2004)]
    )
    with patch.object(networks, "_cocitations", wraps=networks._cocitations) as spy:
        assert_same_rows(
            cocitation_pairs(works_df).collect(), plain.cocitation_pairs(tables)
        )
    unaggregated_df = spy.call_args.args[0].filter("NOT hot")
    assert unaggregated_df.groupBy("list", "b").count().filter("count > 500").isEmpty()


def test_cocitation_shuffles_bounded_rows_per_citation(shuffling_spark):
    # Use grid rows and columns as reference lists: each work appears in two, but no pair does.
    grid = range(60 * 60)
    references = [
        *(grid[i * 60 :][:60] for i in range(60)),
        *(grid[i::60] for i in range(60)),
    ]
    works_df, _ = build_citation_network(shuffling_spark, [[]] * len(grid) + references)
    assert count_shuffled_rows(cocitation_pairs, works_df) < 10 * sum(
        map(len, references)
    )


def test_cocitation_handles_batch_threshold_boundaries(spark):
    # Works 0 and 1 appear only in short lists, but their co-cited works also appear in long ones.
    popular_threshold = networks._POPULAR_WORK_THRESHOLD
    list_threshold = networks._LARGE_LIST_THRESHOLD
    num_cited = 2 * list_threshold
    short_lists = [
        [0, 1, 2 + i % 7, list_threshold - i % 9, num_cited - 1 - i % 60]
        for i in range(popular_threshold)
    ]
    long_lists = [
        range(2, list_threshold + 2),
        range(list_threshold - 40, num_cited - 39),
        range(num_cited - 70, num_cited),
    ]
    works_df, tables = build_citation_network(
        spark, [[]] * num_cited + [*short_lists, [0, 2], *long_lists]
    )
    assert_same_rows(
        cocitation_pairs(works_df).collect(), plain.cocitation_pairs(tables)
    )
