"""Detect benchmark contamination in a training corpus with suffix arrays (after Lee et al., 2022).

Each task splits its documents into shards of bounded size, builds a word-level suffix array per
shard, and binary-searches it for every suffix of the benchmark. The corpus is never shuffled. The
benchmark is sent to the tasks in blocks of bounded size, with one corpus scan per block.

A benchmark has (item_id, text) rows. Ids are compared as strings, with null treated as empty.
Words are runs of ASCII letters, digits and non-ASCII characters, with ASCII letters lowercased.
"""

from collections.abc import Callable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    count,
    expr,
    lit,
    octet_length,
    sort_array,
    struct,
)

from shelfmark.llm.rows import (
    KEY_DDL,
    document_key,
    map_texts,
    pack_rows,
    text_column,
    unpack_rows,
)
from shelfmark.llm.suffix_array import SEPARATOR, SuffixArray, distance_to_separator
from shelfmark.llm.text import (
    ALPHANUMERIC,
    Words,
    list_array,
    concat_ranges,
    split_words,
)
from shelfmark.sources.frames import broadcast_if_small
from shelfmark.sources.scratch import Checkpoint, materialize

WINDOW_WORDS = 10
SHARD_BYTES = 4 << 20
BENCHMARK_BLOCK_BYTES = 8 << 20

_MATCHED_WORD_COUNT_SQL = """aggregate(
    spans, named_struct('words', 0L, 'end', 0L),
    (seen, span) -> named_struct(
        'words', seen.words + greatest(span.end - greatest(span.start, seen.end), 0),
        'end', greatest(seen.end, span.end)),
    seen -> seen.words)"""


def measure_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Return `doc_id`, `n_words`, `n_hit`, `item_ids` and `spans` for each input row.

    A window is `window` consecutive words of a benchmark item, or the whole item if it is shorter.
    `spans` are the zero-based, end-exclusive word ranges that match any window, and cover `n_hit`
    words. `item_ids` are the sorted ids of the matched items. A text without words matches nothing.
    """
    return _find_window_matches(docs, benchmark, window).selectExpr(
        "key.doc_id",
        "n_words",
        f"{_MATCHED_WORD_COUNT_SQL} AS n_hit",
        "item_ids",
        "spans",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Drop rows that contain any benchmark window, preserving all input columns."""
    contaminated = (
        _find_window_matches(docs, benchmark, window)
        .filter("size(spans) > 0")
        .select("key")
    )
    checkpoint = Checkpoint(contaminated, "contaminated", count=count("*"))
    keys = broadcast_if_small(checkpoint.rows, checkpoint.measured["count"])
    return unpack_rows(
        pack_rows(docs, key=document_key()).join(keys, "key", "left_anti")
    )


def find_longest_matches(
    docs: DataFrame, benchmark: DataFrame, min_words: int = 1
) -> DataFrame:
    """Find the longest exact match in the corpus for each benchmark suffix (`item_id`, `offset`).

    The match has `length` words and begins at word `start` of `doc_id`. On ties, only one location
    is returned. Suffixes that match fewer than `min_words` words are omitted.
    """
    schema = "item_id string, offset bigint, length bigint, doc_id bigint, start bigint"
    shard_matches = _search_benchmark_blocks(
        docs,
        benchmark,
        partial(_find_longest_matches_in_shard, max(min_words, 1)),
        schema,
    )
    return (
        reduce(DataFrame.union, shard_matches)
        .groupBy("item_id", "offset")
        .agg(F.max(struct("length", "doc_id", "start")).alias("best"))
        .select("item_id", "offset", "best.*")
    )


def _find_window_matches(
    docs: DataFrame, benchmark: DataFrame, window: int
) -> DataFrame:
    spans_ddl = "spans array<struct<start: bigint, end: bigint>>"
    schema = f"{KEY_DDL}, n_words bigint, item_ids array<string>, {spans_ddl}"
    matches, *other_results = _search_benchmark_blocks(
        docs, benchmark, partial(_find_window_matches_in_shard, window), schema
    )
    if other_results:
        grouped = (
            reduce(DataFrame.union, other_results)
            .filter("size(spans) > 0")
            .groupBy("key")
        )
        other_matches = grouped.agg(
            expr("flatten(collect_set(item_ids)) AS more_ids"),
            expr("flatten(collect_set(spans)) AS more_spans"),
        )
        matches = matches.join(other_matches, "key", "left").selectExpr(
            "key",
            "n_words",
            "coalesce(concat(item_ids, more_ids), item_ids) AS item_ids",
            "sort_array(coalesce(concat(spans, more_spans), spans)) AS spans",
        )
    return matches.withColumn("item_ids", sort_array(array_distinct("item_ids")))


def _search_benchmark_blocks(
    docs: DataFrame,
    benchmark: DataFrame,
    search_shard: Callable[..., dict],
    schema: str,
) -> list[DataFrame]:
    """Materialize one result per benchmark block, so only one block is in memory at a time."""
    return [
        materialize(
            map_texts(docs, partial(search_shard, block), schema, SHARD_BYTES),
            "matches",
        )
        for block in _iter_benchmark_blocks(benchmark)
    ]


class _BenchmarkBlock:
    """A benchmark block encoded as one sequence of token ids, with a SEPARATOR after each item."""

    def __init__(self, ids: list[str], texts: list[str]):
        words = split_words(pa.array(texts, pa.string()), ALPHANUMERIC)
        self.ids = pa.array(ids, pa.string())
        self.lengths = words.counts
        self.vocabulary = pc.unique(words.values)
        self.symbols = self.encode(words)
        self.owners = np.repeat(np.arange(len(ids)), words.counts + 1)
        self.suffix_lengths = distance_to_separator(self.symbols)

    def encode(self, words: Words) -> np.ndarray:
        """Map words to token ids. Out-of-vocabulary words cannot match, so map to SEPARATOR."""
        token_ids = (
            pc.index_in(words.values, self.vocabulary).fill_null(SEPARATOR).to_numpy()
        )
        return np.insert(token_ids, words.bounds[1:], SEPARATOR)


class _Shard:
    def __init__(self, texts: pa.Array, items: _BenchmarkBlock):
        words = split_words(texts, ALPHANUMERIC)
        self.word_counts = words.counts
        self.text_starts = words.bounds + np.arange(len(words.bounds))
        self.suffixes = SuffixArray(
            items.encode(words), depth=int(items.lengths.max(initial=0))
        )

    def text_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.text_starts, positions, "right") - 1


def _iter_benchmark_blocks(benchmark: DataFrame) -> Iterator[_BenchmarkBlock]:
    """Yield one or more benchmark blocks. Only a single-item block can exceed the size limit."""
    item_id = coalesce(col("item_id").cast("string"), lit(""))
    items = benchmark.select(item_id, text_column(), octet_length(text_column()) + 1)
    ids, texts, block_bytes = [], [], 0
    for item_id, text, item_bytes in items.toLocalIterator():
        if ids and block_bytes + item_bytes > BENCHMARK_BLOCK_BYTES:
            yield _BenchmarkBlock(ids, texts)
            ids, texts, block_bytes = [], [], 0
        ids.append(item_id)
        texts.append(text)
        block_bytes += item_bytes
    yield _BenchmarkBlock(ids, texts)


def _find_longest_matches_in_shard(
    min_words: int, items: _BenchmarkBlock, keys: pa.StructArray, texts: pa.Array
) -> dict:
    shard = _Shard(texts, items)
    (longest,) = shard.suffixes.search(items.symbols, items.suffix_lengths)
    match_idx = np.flatnonzero(longest.length >= min_words)
    positions = shard.suffixes.order[longest.low[match_idx]]
    item_idx = items.owners[match_idx]
    text_idx = shard.text_at(positions)
    return {
        "item_id": items.ids.take(item_idx),
        "offset": items.lengths[item_idx] - items.suffix_lengths[match_idx],
        "length": longest.length[match_idx],
        "doc_id": keys.field("doc_id").take(text_idx),
        "start": positions - shard.text_starts[text_idx],
    }


def _find_window_matches_in_shard(
    window: int, items: _BenchmarkBlock, keys: pa.StructArray, texts: pa.Array
) -> dict:
    """Find all occurrences of each window that is covered by its suffix's longest match."""
    shard = _Shard(texts, items)
    window_lengths = np.clip(items.lengths, 1, window)[items.owners]
    longest, prefix_matches = shard.suffixes.search(
        items.symbols, items.suffix_lengths, window_lengths
    )
    match_idx = np.flatnonzero(longest.length >= window_lengths)

    # Identical windows share a suffix array range, so deduplicate to expand each range only once.
    (low, high, length), item_windows = np.unique(
        np.stack(prefix_matches)[:, match_idx], axis=1, return_inverse=True
    )
    text_windows = np.repeat(np.arange(len(low)), high - low)
    starts = shard.suffixes.order[concat_ranges(low, high - low)]
    text_idx, item_idx = _join_on_window(
        (text_windows, shard.text_at(starts)),
        (item_windows.ravel(), items.owners[match_idx]),
    )

    starts, ends = _merge_ranges(starts, starts + length[text_windows])
    text_offsets = shard.text_starts[shard.text_at(starts)]
    spans = pa.StructArray.from_arrays(
        [starts - text_offsets, ends - text_offsets], ["start", "end"]
    )
    return {
        "key": keys,
        "n_words": shard.word_counts,
        "item_ids": list_array(
            items.ids.take(item_idx), np.searchsorted(text_idx, range(len(keys) + 1))
        ),
        "spans": list_array(spans, np.searchsorted(starts, shard.text_starts)),
    }


def _join_on_window(
    texts: tuple[np.ndarray, ...], items: tuple[np.ndarray, ...]
) -> np.ndarray:
    """Join (window, text) and (window, item) pairs into sorted, distinct (text, item) pairs."""
    (text_windows, text_idx), (item_windows, item_idx) = (
        np.unique(p, axis=1) for p in (texts, items)
    )
    starts = np.searchsorted(item_windows, text_windows, "left")
    counts = np.searchsorted(item_windows, text_windows, "right") - starts
    return np.unique(
        [np.repeat(text_idx, counts), item_idx[concat_ranges(starts, counts)]], axis=1
    )


def _merge_ranges(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent ranges and return them in sorted order."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_gap = np.ones(len(starts) + 1, bool)
    is_gap[1:-1] = starts[1:] > ends[:-1]
    return starts[is_gap[:-1]], ends[is_gap[1:]]
