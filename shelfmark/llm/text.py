"""Executor-side text utilities that use flat arrays to avoid a Python object per word."""

import re
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 4 << 20

# Word character classes. Each matches all non-ASCII values, so it works on bytes and code points.
NON_SPACE = r"[^\x20\x09-\x0D]"
ALPHANUMERIC = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]"
ALPHABETIC = r"[^\x00-\x60\x7B-\x7F]"


class Words(NamedTuple):
    """Flattened words for a batch of texts. Text i spans values[bounds[i]:bounds[i + 1]]."""

    values: pa.BinaryArray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text containing each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)


def iter_chunks(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield slices of similar byte size. Only a slice's last text can take it over `max_bytes`."""
    offsets = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy() + 1)
    split_points = np.linspace(0, offsets[-1], 1 - offsets[-1] // -max_bytes)
    return (
        slice(*bounds)
        for bounds in pairwise(
            np.unique(np.searchsorted(offsets, split_points)).tolist()
        )
    )


def lowercase_and_concat(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the texts as concatenated UTF-8 with ASCII letters lowercased, and their offsets."""
    values = texts.fill_null("").cast(pa.binary())
    return join_bytes(values, b"").lower(), value_offsets(values)


def split_words(texts: pa.Array, word_class: str) -> Words:
    """Lowercase ASCII letters and tokenize each text into maximal runs of `word_class`."""
    data, text_offsets = lowercase_and_concat(texts)
    separators = re.sub(word_class.encode(), b"", bytes(range(256)))
    lookup_table = bytes(byte not in separators for byte in range(256))
    is_word_byte = np.frombuffer(data.translate(lookup_table), bool)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = is_word_byte[:-1] & is_word_byte[1:]
    continues_word[text_offsets] = False
    starts = np.flatnonzero(is_word_byte > continues_word[:-1])
    lengths = np.flatnonzero(is_word_byte > continues_word[1:]) + 1 - starts
    values = binary_array(data.translate(None, separators), lengths_to_offsets(lengths))
    return Words(values, np.searchsorted(starts, text_offsets))


def join_bytes(values: pa.BinaryArray, separator: bytes) -> bytes:
    return pc.binary_join(list_array(values, [0, len(values)]), separator)[0].as_py()


def value_offsets(values: pa.BinaryArray) -> np.ndarray:
    return lengths_to_offsets(pc.binary_length(values).to_numpy())


def binary_array(data: bytes, offsets: np.ndarray) -> pa.BinaryArray:
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def list_array(
    values: pa.Array | np.ndarray, offsets: np.ndarray | list[int]
) -> pa.ListArray:
    return pa.ListArray.from_arrays(np.asarray(offsets, np.int32), values)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the rows of `values` between consecutive `offsets`. Empty segments sum to zero."""
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), values.dtype)
    non_empty = offsets[:-1] < offsets[1:]
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty])
    return sums
