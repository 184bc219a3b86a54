"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002) and a pigeonring filter.

Text is split on ASCII whitespace and ASCII letters are lowercased. A shingle is a space-joined word
n-gram, or all the words of a shorter text. A fingerprint bit is set if it is set in the XXH64 hash
of more than half the shingles. A text without words has fingerprint zero.
"""

from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, isnull, struct
from xxhash import xxh64_intdigest

from shelfmark.llm.pigeonring import find_hamming_edges
from shelfmark.llm.rows import KEY_DDL, map_texts, filter_and_deduplicate
from shelfmark.llm.text import (
    NON_SPACE,
    join_bytes,
    concat_ranges,
    split_words,
    value_offsets,
)
from shelfmark.operators.graph import component_roots
from shelfmark.operators.skew import salted_lookup_join
from shelfmark.sources.scratch import materialize

SHINGLE_WORDS = 4
MAX_DIFFERING_BITS = 4

_SEED = 42
_BITS_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(
    float
)


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    distance: int = MAX_DIFFERING_BITS,
) -> DataFrame:
    """Return `doc_id`, `fingerprint` (a signed integer) and `component_id` for each row.

    Fingerprints are connected if they differ in at most `distance` bits. `component_id` is the
    minimum doc_id in the row's connected component, including the row itself. It is null only if
    all of those IDs are null.
    """
    labelled = materialize(
        _assign_component_roots(docs, shingle_words, distance), "rooted"
    )
    component_ids = labelled.groupBy("root").agg(
        F.min("key.doc_id").alias("component_id")
    )
    joined = salted_lookup_join(labelled, component_ids, "root", spread_by="key")
    return joined.select("key.doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    distance: int = MAX_DIFFERING_BITS,
) -> DataFrame:
    """Keep exactly one row with the minimum doc_id per component, preserving all columns."""
    min_key = F.min(struct(isnull("key.doc_id"), "key"))["key"]
    selected_keys = (
        _assign_component_roots(docs, shingle_words, distance)
        .groupBy("root")
        .agg(min_key.alias("key"))
    )
    return filter_and_deduplicate(docs, selected_keys)


def _assign_component_roots(
    docs: DataFrame, shingle_words: int, distance: int
) -> DataFrame:
    """Return each row's `key`, `fingerprint` and the `root` of its connected component."""
    fingerprints = map_texts(
        docs,
        partial(_compute_fingerprints, shingle_words),
        f"{KEY_DDL}, fingerprint bigint",
    )
    fingerprints = materialize(fingerprints, "fingerprints")
    roots = component_roots(find_hamming_edges(fingerprints, distance)).toDF(
        "fingerprint", "root"
    )
    labelled = salted_lookup_join(fingerprints, roots, "fingerprint", spread_by="key")
    return labelled.withColumn("root", coalesce("root", "fingerprint"))


def _compute_fingerprints(
    shingle_words: int, keys: pa.StructArray, texts: pa.Array
) -> dict:
    words = split_words(texts, NON_SPACE)
    widths = np.minimum(words.counts, shingle_words)
    shingle_counts = np.where(widths, words.counts - widths + 1, 0)
    first_word_indices = concat_ranges(words.bounds[:-1], shingle_counts)

    # Join the words with single spaces so that each shingle is a contiguous slice.
    buffer = join_bytes(words.values, b" ")
    starts = value_offsets(words.values) + np.arange(len(words.values) + 1)
    ends = starts[first_word_indices + np.repeat(widths, shingle_counts)] - 1
    shingles = map(
        buffer.__getitem__, map(slice, starts[first_word_indices].data, ends.data)
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, shingles, repeat(_SEED)), "<u8", len(first_word_indices)
    )

    # A histogram of byte values takes one eighth of the work of counting individual bits.
    bin_offsets = np.repeat(np.arange(len(texts)) * 256, shingle_counts)
    fingerprints = np.empty((len(texts), 8), np.uint8)
    for byte_index, byte_values in enumerate(hashes.view(np.uint8).reshape(-1, 8).T):
        histogram = np.bincount(
            bin_offsets + byte_values, minlength=256 * len(texts)
        ).reshape(-1, 256)
        fingerprints[:, byte_index] = np.packbits(
            2 * (histogram @ _BITS_OF_BYTE) > shingle_counts[:, None]
        )
    return {"key": keys, "fingerprint": fingerprints.view("<i8").ravel()}
