"""Tests for mixing sources to target weights with systematic sampling."""

from collections import Counter
from math import ceil, floor

import pytest

from shelfmark.llm.mixing import SourceMix, assign_cyclic_weights
from shelfmark.llm.queries import source_mix
from shelfmark.session import clone_session
from tests.llm import plain
from tests.llm.samples import (
    Document,
    as_multiset,
    collect_documents,
    create_documents_df,
)


def reference_targets(sizes):
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: 1 + i % 3 for i, source in enumerate(sources)}
    capped_targets = {}
    while True:
        size_per_weight = (sum(sizes.values()) - sum(capped_targets.values())) / sum(
            weights.values()
        )
        sources_over_cap = [
            source
            for source, weight in weights.items()
            if weight * size_per_weight > 3 * sizes[source]
        ]
        if not sources_over_cap:
            return capped_targets | {
                source: weight * size_per_weight for source, weight in weights.items()
            }
        capped_targets |= {
            source: 3 * sizes[source]
            for source in sources_over_cap
            if weights.pop(source)
        }


def test_each_source_is_within_one_document_of_target(spark, data_dir, corpus):
    rows = source_mix(spark, data_dir).collect()
    sizes = Counter()
    assert as_multiset(row[:2] for row in rows) == as_multiset(
        plain.word_counts(corpus)
    )
    for row in rows:
        sizes[row.source] += row.size
    for source, target in reference_targets(sizes).items():
        source_rows, rate = [
            row for row in rows if row.source == source
        ], target / sizes[source]
        assert {row.source_size for row in source_rows} == {sizes[source]}
        assert all(row.target == pytest.approx(target) for row in source_rows)
        assert all(
            floor(rate) <= row.copies <= min(ceil(rate), 3) for row in source_rows
        )
        assert abs(sum(row.copies for row in source_rows) - rate * len(source_rows)) < 1
        assert abs(sum(row.taken for row in source_rows) - target) <= max(
            row.size for row in source_rows
        )


def test_mix_depends_on_seed_but_not_partitioning(spark):
    documents = [Document(n, "equal size", source="aab"[n % 3]) for n in range(300)]

    def run_mix(session, partitions, seed):
        docs_df = create_documents_df(session, documents, partitions)
        return Counter(
            collect_documents(
                SourceMix(
                    docs_df, assign_cyclic_weights(docs_df, [1]), seed=seed
                ).documents()
            )
        )

    mix = run_mix(spark, 2, seed=1)
    assert Counter(document.source for document in mix.elements()) == {
        "a": 150,
        "b": 150,
    }
    assert (
        run_mix(clone_session(spark, {"spark.sql.shuffle.partitions": "3"}), 5, seed=1)
        == mix
    )
    assert run_mix(spark, 2, seed=2) != mix


def test_skips_unweighted_or_empty_sources_and_caps_copies(spark):
    texts = {
        "unlisted": "some words",
        "empty": None,
        "scarce": "long " * 300_000,
        "zero": "word",
    }
    docs_df = create_documents_df(
        spark, [Document(1, text, source=source) for source, text in texts.items()]
    )
    weights_df = spark.sql(
        "FROM VALUES ('empty', 5), ('scarce', 1), ('zero', 0) AS t(source, weight)"
    )
    plan_df = (
        SourceMix(docs_df, weights_df, scale=10, max_copies=2)
        .plan()
        .select("source", "copies")
    )
    assert dict(plan_df.collect()) == {
        "unlisted": 0,
        "empty": 0,
        "scarce": 2,
        "zero": 0,
    }


def test_empty_input(spark):
    docs_df = create_documents_df(spark, [])
    assert (
        collect_documents(
            SourceMix(docs_df, assign_cyclic_weights(docs_df)).documents()
        )
        == []
    )
