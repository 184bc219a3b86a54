"""Tests for exact deduplication based on assigning IDs to text blocks."""

from itertools import product

import duckdb
from pyspark.sql.functions import xxhash64

from shelfmark.llm import exact_dedup
from shelfmark.llm.exact_dedup import drop_exact_duplicates, find_duplicate_groups
from shelfmark.llm.queries import EXACT_DUPLICATES_SQL, exact_duplicates
from shelfmark.session import clone_session
from tests.llm import plain
from tests.llm.samples import (
    EDGE_CASE_DOCUMENTS,
    as_multiset,
    collect_documents,
    create_documents_df,
    make_documents,
)


def test_corpus_duplicates_match_sql_and_reference(spark, data_dir, corpus):
    rows = exact_duplicates(spark, data_dir).collect()
    connection = duckdb.connect()
    connection.read_parquet(f"{data_dir}/documents.parquet/*.parquet").create_view(
        "documents"
    )
    assert as_multiset(rows) == as_multiset(
        connection.sql(EXACT_DUPLICATES_SQL).fetchall()
    )
    assert as_multiset(row[:4] for row in rows) == as_multiset(
        plain.duplicate_groups(corpus)
    )


def test_groups_are_exact_with_hash_collisions_and_skewed_blocks(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "_lead", lambda value: xxhash64(value) % 2)
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxBytesPerBatch": "2k",
    }
    blocks = ["ab", "AB", "ba", "é"]
    texts = [
        "".join(parts) for n in range(4) for parts in product(*[blocks] * n, ["", "a"])
    ]
    documents = make_documents(texts + ["abababab"] * 150)
    documents += documents[100:120]
    groups_df = find_duplicate_groups(
        create_documents_df(clone_session(spark, settings), documents), block_bytes=2
    )
    assert as_multiset(groups_df) == as_multiset(plain.duplicate_groups(documents))


def test_keeps_one_row_per_duplicate_group(spark):
    long_text = "0123456789" * 100_000
    documents = EDGE_CASE_DOCUMENTS + make_documents(
        [long_text + "a", long_text + "A", long_text + "b"]
    )
    deduplicated = collect_documents(
        drop_exact_duplicates(
            create_documents_df(spark, documents), block_bytes=300_000
        )
    )
    expected_ids = [None, -1, -3, -4, -6, -6, -7, -8, -9, 2**62, 1, 2]
    assert as_multiset([document.doc_id] for document in deduplicated) == as_multiset(
        [doc_id] for doc_id in expected_ids
    )


def test_empty_input(spark):
    assert find_duplicate_groups(create_documents_df(spark, [])).collect() == []
