"""Splitting texts inside a task."""

from itertools import pairwise

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfmark.llm.text import ALPHANUMERIC, NON_SPACE, iter_chunks, split_words
from tests.llm import plain

TEXTS = st.lists(
    st.none() | st.text("aZ9 \t\n_.É \x00\U0001f600", max_size=12), max_size=8
)


@given(TEXTS)
@settings(deadline=None)
def test_words_are_those_of_the_patterns_and_never_span_texts(texts):
    sliced = pa.array(["skipped", *texts], pa.string())[1:]
    expectations = {
        NON_SPACE: plain.spaced_words,
        ALPHANUMERIC: plain.alphanumeric_words,
    }
    for word_class, expected in expectations.items():
        words = split_words(sliced, word_class)
        spelled = [word.decode() for word in words.values.to_pylist()]
        assert [spelled[a:b] for a, b in pairwise(words.bounds)] == list(
            map(expected, texts)
        )


@given(TEXTS, st.integers(1, 40))
@settings(deadline=None)
def test_chunks_cover_all_texts_within_their_bound(texts, limit):
    parts = [texts[part] for part in iter_chunks(pa.array(texts, pa.string()), limit)]
    assert sum(parts, []) == texts
    assert all(
        part and len("".join(filter(None, part[:-1])).encode()) <= limit
        for part in parts
    )
