"""Tests for suffix array search and benchmark decontamination."""

from os.path import commonprefix
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfmark.llm import decontamination
from shelfmark.llm.decontamination import (
    measure_contamination,
    drop_contaminated,
    find_longest_matches,
)
from shelfmark.llm.queries import benchmark_contamination
from shelfmark.llm.suffix_array import SEPARATOR, SuffixArray, distance_to_separator
from tests.llm import plain
from tests.llm.samples import (
    EDGE_CASE_DOCUMENTS,
    as_multiset,
    collect_documents,
    create_documents_df,
    make_documents,
)

SYMBOLS = st.lists(st.sampled_from([0, 0, 0, 0, 1, 1, 2, SEPARATOR]), max_size=60)


def create_benchmark_df(spark, items):
    return create_documents_df(spark, items, partitions=1).withColumnRenamed(
        "doc_id", "item_id"
    )


def random_texts(seed, count, word_limit):
    rng = Random(seed)
    words = ["a", "B,", "b", "é"]
    return [
        " ".join(rng.choices(words, k=rng.randrange(word_limit))) for _ in range(count)
    ]


@given(SYMBOLS, SYMBOLS, st.integers(1, 70))
@settings(deadline=None, max_examples=300)
def test_search_finds_all_occurrences_of_longest_match(text, query, limit):
    text, query = text + [SEPARATOR], query + [SEPARATOR]
    limits = distance_to_separator(np.array(query)).clip(max=limit)
    suffix_array = SuffixArray(np.array(text), depth=int(limits.max()))
    (matches,) = suffix_array.search(np.array(query), limits)
    for start, (low, high, length) in enumerate(zip(*matches)):
        suffix = query[start : start + limits[start]]
        prefix_lengths = [
            len(commonprefix([suffix, text[pos:]])) for pos in range(len(text))
        ]
        assert length == max(prefix_lengths)
        positions = [
            pos
            for pos, prefix_length in enumerate(prefix_lengths)
            if prefix_length == length > 0
        ]
        assert sorted(suffix_array.order[low:high]) == positions


def test_corpus_contamination_matches_reference(
    spark, data_dir, corpus, benchmark_items
):
    expected = [
        (
            doc_id,
            n_words,
            n_hit,
            len(item_ids),
            plain.digest(",".join(item_ids)),
            n_hit > 0,
        )
        for doc_id, n_words, n_hit, item_ids in plain.contamination(
            corpus, benchmark_items
        )
    ]
    assert any(row[-1] for row in expected)
    assert as_multiset(benchmark_contamination(spark, data_dir)) == as_multiset(
        expected
    )


@pytest.mark.parametrize("block_bytes", [120, 1 << 20])
def test_short_edge_case_and_overlapping_items_across_block_sizes(
    spark, monkeypatch, block_bytes
):
    monkeypatch.setattr(decontamination, "BENCHMARK_BLOCK_BYTES", block_bytes)
    monkeypatch.setattr(decontamination, "SHARD_BYTES", 300)
    documents = make_documents(random_texts(1, 80, 30)) + EDGE_CASE_DOCUMENTS
    items = [
        *enumerate(random_texts(2, 12, 14)),
        (None, "SAME row"),
        (3, "日本語"),
        (20, None),
    ]
    rows = measure_contamination(
        create_documents_df(spark, documents),
        create_benchmark_df(spark, items),
        window=5,
    ).collect()
    actual = [(row.doc_id, row.n_words, row.n_hit, tuple(row.item_ids)) for row in rows]
    assert as_multiset(actual) == as_multiset(
        plain.contamination(documents, items, window=5)
    )


def test_longest_matches_report_correct_lengths_and_positions(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "SHARD_BYTES", 200)
    texts = random_texts(3, 40, 25)
    items = random_texts(4, 6, 20)
    matches_df = find_longest_matches(
        create_documents_df(spark, make_documents(texts)),
        create_benchmark_df(spark, enumerate(items)),
    )
    rows = matches_df.collect()
    corpus = list(map(plain.alphanumeric_words, texts))
    assert len(rows) == sum(len(item.split()) for item in items)
    for item_id, offset, length, doc_id, start in rows:
        suffix = plain.alphanumeric_words(items[int(item_id)])[offset:]
        doc_suffixes = (words[pos:] for words in corpus for pos in range(len(words)))
        assert length == max(
            len(commonprefix([suffix, doc_suffix])) for doc_suffix in doc_suffixes
        )
        assert corpus[doc_id][start : start + length] == suffix[:length]


def test_drops_only_long_repetitive_contaminated_document(spark):
    docs_df = create_documents_df(
        spark, make_documents(["la " * 300_000]) + EDGE_CASE_DOCUMENTS
    )
    clean_df = drop_contaminated(
        docs_df, create_benchmark_df(spark, [(1, "la " * 20_000)])
    )
    assert as_multiset(collect_documents(clean_df)) == as_multiset(EDGE_CASE_DOCUMENTS)


def test_empty_tables(spark):
    assert (
        measure_contamination(
            create_documents_df(spark, []), create_benchmark_df(spark, [(1, "a")])
        ).collect()
        == []
    )
    clean_df = drop_contaminated(
        create_documents_df(spark, EDGE_CASE_DOCUMENTS), create_benchmark_df(spark, [])
    )
    assert as_multiset(collect_documents(clean_df)) == as_multiset(EDGE_CASE_DOCUMENTS)
