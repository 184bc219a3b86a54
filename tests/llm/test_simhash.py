"""Tests for SimHash fingerprints and the pigeonring search."""

from itertools import combinations_with_replacement
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from shelfmark.llm import pigeonring
from shelfmark.llm.pigeonring import Pigeonring, find_hamming_edges
from shelfmark.llm.queries import simhash_components
from shelfmark.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from shelfmark.operators.graph import connected_components
from shelfmark.session import clone_session
from tests.llm import plain
from tests.llm.samples import (
    EDGE_CASE_DOCUMENTS,
    as_multiset,
    collect_documents,
    create_documents_df,
    make_documents,
)


def test_components_match_brute_force(spark, data_dir, corpus):
    assert as_multiset(simhash_components(spark, data_dir)) == as_multiset(
        plain.simhash_components(corpus)
    )


@pytest.mark.parametrize("count", [10**3, 10**9, 10**11])
def test_chain_filter_keeps_all_near_pairs_and_prunes_most_others(count):
    ring = Pigeonring.sized_for(count, 4)
    lowest_bits = [0, *(mask & -mask for mask in ring.segment_masks)]
    bit_combinations = combinations_with_replacement(lowest_bits, 4)
    near_diffs = [
        sum(bit << shift for shift, bit in enumerate(bits)) for bits in bit_combinations
    ]
    assert ring.has_viable_chain(np.array(near_diffs, np.uint64)).all()
    candidates = np.random.default_rng(0).integers(2**64, size=10_000, dtype=np.uint64)
    table_masks = np.array(ring.table_masks, np.uint64)
    assert (
        ring.has_viable_chain(candidates & ~np.resize(table_masks, 10_000)).mean()
        < 0.05
    )


def test_splitting_oversized_buckets_preserves_components(spark, monkeypatch):
    monkeypatch.setattr(pigeonring, "MAX_BUCKET", 40)
    spark = clone_session(spark, {"spark.sql.execution.arrow.maxBytesPerBatch": "8k"})
    rng = Random(0)
    bit_positions = (rng.sample(range(64), rng.randrange(2, 8)) for _ in range(500))
    fingerprints = np.array(
        [sum(1 << bit for bit in bits) for bits in bit_positions], np.uint64
    ).view(np.int64)
    nodes_df = spark.createDataFrame(pa.table({"node": np.unique(fingerprints)}))
    components_df = connected_components(
        nodes_df, find_hamming_edges(nodes_df.toDF("fingerprint"), 4)
    )
    expected = plain.hamming_components(fingerprints.tolist(), 4)
    assert 50 < len(set(expected.values())) < 400
    assert dict(components_df.select("node", "component").collect()) == expected


def test_deduplication_keeps_one_row_per_component(spark):
    long_text = " ".join(map(str, range(200_000)))
    documents = EDGE_CASE_DOCUMENTS + make_documents(
        [long_text + " and a little more", long_text]
    )
    deduplicated = collect_documents(
        drop_near_duplicates(create_documents_df(spark, documents))
    )
    expected_ids = [None, -3, -5, -6, -6, -7, -8, -9, 2**62, 0]
    assert as_multiset([document.doc_id] for document in deduplicated) == as_multiset(
        [doc_id] for doc_id in expected_ids
    )


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(create_documents_df(spark, [])).collect() == []
