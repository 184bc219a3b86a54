"""A text classifier using averaged, hashed subword embeddings and a linear softmax layer.

Follows Joulin et al., "Bag of tricks for efficient text classification", 2017.
Subwords are character n-grams of length one to four, including word boundary markers.
"""

from dataclasses import dataclass
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfmark.llm.text import (
    ALPHABETIC,
    lengths_to_offsets,
    join_bytes,
    concat_ranges,
    sum_segments,
    split_words,
)

BUCKET_BITS = 18
DIMENSIONS = 16

_MAX_SUBWORD_LENGTH = 4
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_PASSAGE_WORDS = (1, 2, 4, 8, 16, 32)
_BATCH_PASSAGES = 32
_MIN_STEPS = 600
_EMBEDDING_LEARNING_RATE = 1.0
_SOFTMAX_LEARNING_RATE = 0.01
_HOLDOUT_INTERVAL = 5
_CALIBRATION_SCALES = 2.0 ** np.arange(-2, 4.5, 0.5)
_HALF_SATURATION_SIZES = (1, 8, 32, 128, 512)


class Subwords:
    """Hashed subword features for a batch of texts. Each distinct word is hashed only once."""

    def __init__(self, texts: pa.Array):
        words = split_words(texts, ALPHABETIC)
        encoded = words.values.dictionary_encode()
        self.text_bounds = words.bounds
        self.words = encoded.indices.to_numpy().astype(np.intp)
        self.buckets, self.counts = _hash_subwords(encoded.dictionary)
        self.word_bounds = lengths_to_offsets(self.counts)

    def means(
        self, tables: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the mean-pooled table values and the subword count for each segment of words."""
        sizes = sum_segments(self.counts[self.words], offsets)
        word_sums = (
            sum_segments(table[self.buckets], self.word_bounds) for table in tables
        )
        sums = np.stack(
            [sum_segments(values[self.words], offsets) for values in word_sums], axis=1
        )
        return sums / np.maximum(sizes, 1)[:, None], sizes


class Prediction(NamedTuple):
    """Each text's predicted class, its probability, and fraction of subwords seen in training."""

    label: np.ndarray
    probability: np.ndarray
    familiarity: np.ndarray


@dataclass
class SubwordClassifier:
    """Computes logits by averaging `tables` over a text's subwords and applying `softmax_weights`.

    Calibration multiplies them by `scale` * n / (n + `half_evidence`) for a text of n subwords.
    """

    tables: np.ndarray
    softmax_weights: np.ndarray
    seen: np.ndarray
    scale: float = 1.0
    half_evidence: float = 1.0
    usual_familiarity: float = 0.0

    @classmethod
    def fit(cls, texts: pa.Array, labels: np.ndarray, seed: int) -> "SubwordClassifier":
        """Train on variable-length passages; hold out every fifth text per class to calibrate."""
        rng = np.random.default_rng(seed)
        subwords = Subwords(texts)
        offsets = _passage_bounds(subwords.text_bounds, rng)
        text_indices = np.searchsorted(subwords.text_bounds, offsets[:-1], "right") - 1
        rank_in_class = np.empty(len(labels), np.int64)
        rank_in_class[np.argsort(labels, kind="stable")] = concat_ranges(
            1, np.bincount(labels)
        )
        is_holdout = (rank_in_class % _HOLDOUT_INTERVAL == 0)[text_indices]

        # Zero-initialize embeddings so subwords unseen in training contribute nothing.
        model = cls(
            tables=np.zeros((DIMENSIONS, 1 << BUCKET_BITS), np.float32, order="F"),
            softmax_weights=rng.normal(size=(DIMENSIONS, labels.max() + 1)).astype(
                np.float32
            ),
            seen=np.zeros(1 << BUCKET_BITS, np.float32),
        )
        model._train(
            subwords, offsets, labels[text_indices], np.flatnonzero(~is_holdout), rng
        )
        model._fold()
        if is_holdout.any():
            model._calibrate(subwords, offsets, labels[text_indices], is_holdout)
        return model

    def predict(self, texts: pa.Array) -> Prediction:
        subwords = Subwords(texts)
        logits, coverage, sizes = self._evidence(subwords, subwords.text_bounds)
        probabilities = _softmax(
            _calibrate_logits(logits, sizes, self.scale, self.half_evidence)
        )
        return Prediction(
            probabilities.argmax(axis=1), probabilities.max(axis=1), coverage
        )

    def _evidence(
        self, subwords: Subwords, offsets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        means, sizes = subwords.means([*self.tables, self.seen], offsets)
        return means[:, :-1] @ self.softmax_weights, means[:, -1], sizes

    def _train(
        self,
        subwords: Subwords,
        offsets: np.ndarray,
        labels: np.ndarray,
        train_indices: np.ndarray,
        rng: np.random.Generator,
    ) -> None:
        """Run SGD with linear learning rate decay for enough epochs to reach `_MIN_STEPS`."""
        n_batches = -(len(train_indices) // -_BATCH_PASSAGES)
        n_epochs = -(_MIN_STEPS // -n_batches) if n_batches else 0
        for epoch in range(n_epochs):
            for step, batch in enumerate(
                np.array_split(rng.permutation(train_indices), n_batches)
            ):
                lengths = offsets[batch + 1] - offsets[batch]
                words = subwords.words[concat_ranges(offsets[batch], lengths)]
                counts = subwords.counts[words]
                buckets = subwords.buckets[
                    concat_ranges(subwords.word_bounds[words], counts)
                ]
                lr_scale = 1 - (epoch + step / n_batches) / n_epochs
                self._descend(
                    buckets,
                    sum_segments(counts, lengths_to_offsets(lengths)),
                    labels[batch],
                    lr_scale,
                )

    def _descend(
        self,
        buckets: np.ndarray,
        sizes: np.ndarray,
        labels: np.ndarray,
        lr_scale: float,
    ) -> None:
        """Apply one SGD step to a batch. `sizes` gives the number of `buckets` in each passage."""
        unique_buckets, inverse = np.unique(buckets, return_inverse=True)
        flat_indices = (
            np.repeat(np.arange(len(sizes)) * len(unique_buckets), sizes) + inverse
        )
        counts = np.bincount(
            flat_indices, minlength=len(sizes) * len(unique_buckets)
        ).astype(np.float32)
        frequencies = counts.reshape(len(sizes), len(unique_buckets)) / np.float32(
            np.maximum(sizes, 1)[:, None]
        )
        embeddings = self.tables.T.take(unique_buckets, axis=0)
        pooled = frequencies @ embeddings
        logit_grads = _softmax(pooled @ self.softmax_weights)
        logit_grads[np.arange(len(labels)), labels] -= 1
        embedding_grads = frequencies.T @ (logit_grads @ self.softmax_weights.T)
        self.tables.T[unique_buckets] = (
            embeddings - lr_scale * _EMBEDDING_LEARNING_RATE * embedding_grads
        )
        self.softmax_weights -= (
            lr_scale * _SOFTMAX_LEARNING_RATE * pooled.T @ logit_grads
        )
        self.seen[unique_buckets] = 1

    def _fold(self) -> None:
        """Fuse the embedding and output layers if that leaves fewer tables to average."""
        n_classes = self.softmax_weights.shape[1]
        if n_classes < DIMENSIONS:
            self.tables = self.softmax_weights.T @ self.tables
            self.softmax_weights = np.eye(n_classes, dtype=np.float32)
        self.tables = np.ascontiguousarray(self.tables)

    def _calibrate(
        self,
        subwords: Subwords,
        offsets: np.ndarray,
        labels: np.ndarray,
        is_holdout: np.ndarray,
    ) -> None:
        """Grid-search the calibration parameters to minimize log loss on held-out passages."""
        logits, coverage, sizes = (
            array[is_holdout] for array in self._evidence(subwords, offsets)
        )
        target_indices = (np.arange(len(logits)), labels[is_holdout])

        def log_loss(params: tuple[float, float]) -> float:
            return -np.log(
                _softmax(_calibrate_logits(logits, sizes, *params))[target_indices]
                + 1e-12
            ).mean()

        self.scale, self.half_evidence = min(
            product(_CALIBRATION_SCALES, _HALF_SATURATION_SIZES), key=log_loss
        )
        self.usual_familiarity = float(np.median(coverage))


def _hash_subwords(words: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash buckets of all subwords in word order, and the subword count per word."""
    padded = pa.scalar(f" {join_bytes(words, b' ').decode(errors='replace').lower()} ")
    letters = pc.replace_substring_regex(padded, r"[^\pL\pM ]+", "").as_py()
    code_points = np.frombuffer(
        (letters + " " * _MAX_SUBWORD_LENGTH).encode("utf-32-le"), np.uint32
    )
    size = len(letters) - 1
    is_letter = code_points != ord(" ")

    # A subword may start or end with a space, but must contain at least one letter.
    hashes = np.empty((size, _MAX_SUBWORD_LENGTH), np.uint32)
    valid = np.empty((size, _MAX_SUBWORD_LENGTH), bool)
    rolling_hash = np.zeros(size, np.uint32)
    within_word = np.ones(size, bool)
    for last in range(_MAX_SUBWORD_LENGTH):
        rolling_hash = (
            (rolling_hash ^ rolling_hash >> 15) + code_points[last : last + size]
        ) * _HASH_MULTIPLIER
        hashes[:, last] = rolling_hash >> 32 - BUCKET_BITS
        if last > 1:
            within_word &= is_letter[last - 1 : last - 1 + size]
        valid[:, last] = (
            within_word
            if last > 1
            else is_letter[:size] | is_letter[last : last + size]
        )
    word_offsets = (
        np.flatnonzero(~is_letter[: size + 1])[: len(words) + 1] * _MAX_SUBWORD_LENGTH
    )
    indices = np.flatnonzero(valid)
    return hashes.ravel()[indices].astype(np.intp), np.diff(
        np.searchsorted(indices, word_offsets)
    )


def _passage_bounds(text_offsets: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Split texts into random-length passages so training covers both short and long inputs."""
    split_points = np.cumsum(rng.choice(_PASSAGE_WORDS, text_offsets[-1]))
    return np.union1d(text_offsets, split_points[split_points < text_offsets[-1]])


def _calibrate_logits(
    logits: np.ndarray, sizes: np.ndarray, scale: float, half_saturation: float
) -> np.ndarray:
    return logits * (scale * sizes / (sizes + half_saturation))[:, None]


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
