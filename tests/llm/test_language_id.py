"""Tests for language identification, evaluated on held-out documents."""

from collections import Counter
from zlib import crc32

import numpy as np
import pytest

from shelfmark.llm import language_id
from shelfmark.llm.language_id import LanguageIdentifier
from shelfmark.llm.queries import language_predictions
from tests.llm.samples import (
    EDGE_CASE_DOCUMENTS,
    Document,
    collect_documents,
    create_documents_df,
    make_documents,
)


@pytest.fixture(scope="module")
def identifier(spark, realistic):
    return LanguageIdentifier.fit(create_documents_df(spark, realistic[:600]))


def test_identifies_language_of_held_out_documents(spark, data_dir, corpus, realistic):
    rows = language_predictions(spark, data_dir).collect()
    assert Counter(row.doc_id for row in rows) == Counter(
        document.doc_id for document in corpus
    )
    rows_by_id = {row.doc_id: row for row in rows}
    held_out = [d for d in realistic if crc32(str(d.doc_id).encode()) % 3 == 1]
    assert [d for d in realistic if rows_by_id[d.doc_id].held_out] == held_out
    assert np.mean([rows_by_id[d.doc_id].lang_pred == d.lang for d in held_out]) >= 0.99
    assert np.mean([rows_by_id[d.doc_id].rejected for d in held_out]) <= 0.01
    assert all(0 <= row.score <= 1 for row in rows)
    assert {row.doc_id for row in rows if row.lang_pred == "und"} == {
        None,
        -1,
        -2,
        -3,
        -9,
    }


def test_single_word_scores_are_calibrated(spark, identifier, realistic):
    word_docs = [
        Document(0, word, d.lang)
        for d in realistic[600:]
        for word in d.text.split()[:8]
    ]
    rows = identifier.identify(create_documents_df(spark, word_docs)).collect()
    assert (
        abs(np.mean([row.score - (row.lang_pred == row.lang) for row in rows])) <= 0.05
    )
    rejected_correct = [row.lang_pred == row.lang for row in rows if row.rejected]
    accepted_correct = [row.lang_pred == row.lang for row in rows if not row.rejected]
    assert np.mean(rejected_correct) < 0.8 < np.mean(accepted_correct)


def test_drops_unknown_language_and_empty_texts_and_scores_long_text_in_full(
    spark, identifier, realistic
):
    german, french = (
        " ".join(d.text for d in realistic if d.lang == lang) for lang in ("de", "fr")
    )
    unsupported_texts = [
        "Это обычное русское предложение о погоде.",
        "これは日本語の文です。",
        "",
        None,
        "1 + 2",
    ]
    docs_df = create_documents_df(
        spark, make_documents([german[:20_000] + french * 3, *unsupported_texts])
    )
    assert [
        document.doc_id
        for document in collect_documents(identifier.drop_rejected(docs_df))
    ] == [0]
    assert identifier.identify(docs_df).filter("doc_id = 0").first().lang_pred == "fr"


def test_training_sample_is_bounded_and_deduplicated(spark, realistic):
    docs_df = create_documents_df(spark, realistic + [realistic[0]] * 2000)
    row_limited_sample = language_id._sample_by_language(
        docs_df, max_rows=40, max_bytes=1 << 30, seed=0
    )
    assert set(Counter(row_limited_sample["lang"].to_pylist()).values()) == {10}
    assert len(row_limited_sample["text"].unique()) == 40
    assert (
        len(
            language_id._sample_by_language(docs_df, max_rows=1000, max_bytes=4, seed=0)
        )
        == 4
    )


def test_untrained_identifier_drops_only_texts_without_letters(spark, identifier):
    untrained = LanguageIdentifier.fit(create_documents_df(spark, []))
    accepted_docs = collect_documents(
        untrained.drop_rejected(create_documents_df(spark, EDGE_CASE_DOCUMENTS))
    )
    assert len(accepted_docs) == len(EDGE_CASE_DOCUMENTS) - 5
    assert identifier.identify(create_documents_df(spark, [])).collect() == []
