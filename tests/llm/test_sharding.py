"""Tests for consistent hashing with bounded loads."""

from bisect import bisect_left
from collections import Counter
from itertools import count
from zlib import crc32

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import xxhash64

from shelfmark.llm.queries import ring_shards
from shelfmark.llm.sharding import HashRing, assign_shards, write_shards
from shelfmark.session import clone_session
from tests.llm.samples import (
    EDGE_CASE_DOCUMENTS,
    as_multiset,
    create_documents_df,
    make_documents,
)


def assert_balanced_and_contiguous(rows, num_shards):
    slots_by_shard = [
        sorted(row.slot for row in rows if row.shard == shard)
        for shard in range(num_shards)
    ]
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard)
    assert sum(map(len, slots_by_shard)) == len(rows)
    assert max(map(len, slots_by_shard)) - min(map(len, slots_by_shard)) <= 1


def test_corpus_is_sharded_evenly(spark, data_dir, corpus):
    rows = ring_shards(spark, data_dir).collect()
    assert_balanced_and_contiguous(rows, 16)
    texts = [(doc_id, (text or "").encode()) for doc_id, text, *_ in corpus]
    expected = [(doc_id, len(text) + 1, crc32(text), "rows") for doc_id, text in texts]
    assert as_multiset(row[:4] for row in rows) == as_multiset(expected)


def test_assignments_match_sequential_ring_traversal(spark):
    docs_df = create_documents_df(
        spark,
        make_documents(["one hot text"] * 200 + [f"text {n}" for n in range(400)]),
    )
    hashed_df = docs_df.select(
        xxhash64("text"), xxhash64("doc_id", xxhash64("text")), "doc_id"
    )
    ring = HashRing(6, 4)
    loads = Counter()
    expected = []
    sort_keys = (
        (bisect_left(ring.points, text_hash) % 24, tiebreak, i)
        for text_hash, tiebreak, i in hashed_df.collect()
    )
    for arc, _, doc_id in sorted(sort_keys):
        shard = next(
            s for node in count(arc) if loads[s := ring.owners[node % 24]] < 100
        )
        expected.append((doc_id, shard, loads[shard]))
        loads[shard] += 1
    sharded_df = assign_shards(docs_df, 6, virtual_nodes=4)
    assert as_multiset(sharded_df.select("doc_id", "shard", "slot")) == as_multiset(
        expected
    )


def test_adding_a_shard_reassigns_few_rows(spark):
    documents = make_documents(f"text {n}" for n in range(8000))
    other_session = clone_session(spark, {"spark.sql.shuffle.partitions": "3"})
    before, after = (
        dict(
            assign_shards(create_documents_df(s, documents), n, slack=0.1)
            .select("doc_id", "shard")
            .collect()
        )
        for s, n in ((spark, 16), (other_session, 17))
    )
    assert max(Counter(before.values()).values()) <= 1.1 * 8000 / 16
    assert sum(before[doc_id] != after[doc_id] for doc_id in before) < 1.5 * 8000 / 17


def test_shards_are_written_in_slot_order_with_all_columns(spark, tmp_path):
    sharded_df = assign_shards(
        create_documents_df(
            spark, EDGE_CASE_DOCUMENTS + make_documents(["long " * 400_000])
        ),
        2,
    )
    assert_balanced_and_contiguous(sharded_df.select("shard", "slot").collect(), 2)
    write_shards(sharded_df, f"{tmp_path}/shards")
    written = pq.read_table(sorted(map(str, tmp_path.glob("shards/shard=1/*.parquet"))))
    assert written["slot"].to_pylist() == list(range(8))
    assert set(written["arc"].to_pylist()) == {"theirs"}


def test_accepts_empty_input_and_rejects_zero_shards(spark):
    assert assign_shards(create_documents_df(spark, []), 4).collect() == []
    with pytest.raises(ValueError):
        assign_shards(create_documents_df(spark, []), 0)
