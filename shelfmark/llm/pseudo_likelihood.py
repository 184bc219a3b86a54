"""Document scoring by masked pseudo-likelihood (Besag, 1975; Salazar et al., 2020).

A document's score is the sum of each token's log probability given its left and right context.
Text is split on ASCII whitespace and ASCII letters are lowercased. The most frequent tokens each
have their own class, and the rest are grouped into classes by suffix:

    P(token | context) = P(class | context) * count(token) / count(class)

A window network predicts the first factor. It is trained on every token of the corpus by iterative
parameter mixing: in each phase, every task trains a replica on its partition and the replicas are
averaged (McDonald, Hall and Mann, 2010). The second factor uses exact token counts, which stay in a
DataFrame. Only the frequent tokens are sent to tasks, and those are the hot keys that would
otherwise skew the join.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from math import isqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    log,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)
from xxhash import xxh3_64_intdigest

from shelfmark.llm.rows import document_key, map_texts, text_column
from shelfmark.llm.text import (
    NON_SPACE,
    Words,
    iter_chunks,
    join_bytes,
    list_array,
    sum_segments,
    split_words,
    value_offsets,
)
from shelfmark.llm.window_network import CLASSES, Trainer, WindowNetwork, ContextWindows
from shelfmark.session import get_shuffle_partitions, with_tuned_session
from shelfmark.sources.scratch import materialize

FREQUENT_TOKENS = 1 << 20

_SINGLE_TOKEN_CLASSES = CLASSES // 2
_SUFFIX_CLASSES = CLASSES - _SINGLE_TOKEN_CLASSES
_SUFFIX_BYTES = 3
_LEARNING_RATE = 0.01

# Cumulative fraction of documents processed after each phase. Replicas that diverge far from the
# untrained weights average poorly, so the early phases are short.
_PHASE_ENDS = (0, 1 / 16, 1 / 4, 1)


@dataclass(frozen=True)
class _Vocabulary:
    """Frequent tokens and their counts, most frequent first, plus the total count of each class."""

    tokens: np.ndarray
    counts: np.ndarray
    class_counts: np.ndarray

    def look_up(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the class and count of each token. Out-of-vocabulary tokens have count 0."""
        indices = (
            pc.index_in(pa.array(tokens), pa.array(self.tokens))
            .fill_null(-1)
            .to_numpy()
        )
        has_own_class = (indices >= 0) & (indices < _SINGLE_TOKEN_CLASSES)
        classes = np.where(
            has_own_class, indices, _SINGLE_TOKEN_CLASSES + tokens % _SUFFIX_CLASSES
        )
        return classes.astype(np.int16), np.append(self.counts, 0)[indices]


@dataclass(frozen=True)
class MaskedModel:
    token_counts: DataFrame
    vocabulary: _Vocabulary
    weights: np.ndarray

    @classmethod
    def fit(cls, docs: DataFrame, epochs: int = 1, seed: int = 0) -> "MaskedModel":
        """Train on all documents. The weights vary slightly with the input partitioning."""
        chunk_counts = map_texts(docs, _count_tokens, "token bigint, count bigint")
        counts = materialize(
            chunk_counts.groupBy("token").agg(F.sum("count").alias("count")), "tokens"
        )
        vocabulary = _build_vocabulary(counts)
        weights = WindowNetwork.untrained(vocabulary.class_counts, seed).weights
        for epoch in range(epochs):
            split_key = (
                pmod(xxhash64(document_key(), lit(seed + epoch)), lit(1024)) / 1024
            )
            for start, end in pairwise(_PHASE_ENDS):
                texts = (
                    with_tuned_session(docs)
                    .filter((split_key >= start) & (split_key < end))
                    .select(text_column())
                )
                weights = _train_and_average(texts, vocabulary, weights, seed + epoch)
        return cls(counts, vocabulary, weights)

    def score(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, `n_tokens`, `pseudo_log_likelihood` and `pseudo_perplexity` per row.

        Tokens unseen in training get a count of 1. A text without tokens has a log likelihood
        of 0 and a null perplexity.
        """
        score_func = partial(_score_chunk, self.vocabulary, self.weights)
        schema = "doc_id bigint, n_tokens bigint, known double, rare array<bigint>"
        scored = map_texts(docs, score_func, schema)
        # Materialize the generated row IDs so that a task retry cannot reassign them.
        scored = materialize(
            scored.withColumn("row", monotonically_increasing_id()), "scores"
        )
        rare_log_counts = (
            scored.select("row", explode("rare").alias("token"))
            .join(self.token_counts.filter("count > 1"), "token")
            .groupBy("row")
            .agg(F.sum(log("count")).alias("rest"))
        )
        total_sql = "known + coalesce(rest, 0)"
        return scored.join(rare_log_counts, "row", "left").selectExpr(
            "doc_id",
            "n_tokens",
            f"{total_sql} AS pseudo_log_likelihood",
            f"exp(-try_divide({total_sql}, n_tokens)) AS pseudo_perplexity",
        )


def _build_vocabulary(counts: DataFrame) -> _Vocabulary:
    suffix_counts = (
        counts.groupBy(pmod("token", lit(_SUFFIX_CLASSES)))
        .agg(F.sum("count"))
        .collect()
    )
    class_counts = np.zeros(CLASSES, np.int64)
    # Give each suffix class a pseudocount of 1 to account for unseen tokens.
    class_counts[_SINGLE_TOKEN_CLASSES:] = 1
    for suffix_class, count in suffix_counts:
        class_counts[_SINGLE_TOKEN_CLASSES + suffix_class] += count

    # At most FREQUENT_TOKENS tokens can each exceed 1 / FREQUENT_TOKENS of all occurrences.
    frequent = counts.filter(
        col("count") * FREQUENT_TOKENS > int(class_counts.sum())
    ).toArrow()
    frequent = frequent.sort_by([("count", "descending"), ("token", "ascending")])
    tokens = frequent["token"].to_numpy()
    token_counts = frequent["count"].to_numpy()
    top_counts = token_counts[:_SINGLE_TOKEN_CLASSES]
    class_counts[: len(top_counts)] = top_counts
    np.subtract.at(
        class_counts,
        _SINGLE_TOKEN_CLASSES + tokens[:_SINGLE_TOKEN_CLASSES] % _SUFFIX_CLASSES,
        top_counts,
    )
    return _Vocabulary(tokens, token_counts, class_counts)


def _train_and_average(
    texts: DataFrame, vocabulary: _Vocabulary, weights: np.ndarray, seed: int
) -> np.ndarray:
    """Train one replica per partition and return their average, weighted by token count.

    The replicas are summed with a two-level tree aggregation.
    """
    schema = "tokens bigint, weighted binary"
    replicas = texts.mapInArrow(
        partial(_train_replica, vocabulary, weights, seed), schema
    )
    n_reducers = isqrt(get_shuffle_partitions(texts.sparkSession))
    partial_sums = replicas.repartition(n_reducers).mapInArrow(_sum_replicas, schema)
    n_tokens, weighted_sum = _sum_weight_batches(partial_sums.toArrow().to_batches())
    return (weighted_sum / n_tokens).astype(np.float32) if n_tokens else weights


def _train_replica(
    vocabulary: _Vocabulary,
    weights: np.ndarray,
    seed: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    trainer = Trainer(weights, _LEARNING_RATE, seed)
    for batch in batches:
        for chunk in iter_chunks(batch["text"]):
            words, unique_tokens, indices = _tokenise(batch["text"][chunk])
            classes, _ = vocabulary.look_up(unique_tokens)
            trainer.learn(ContextWindows(classes[indices], words.owners))
    yield from _to_weight_batches(
        trainer.tokens, trainer.tokens * trainer.network.weights.astype(float)
    )


def _sum_replicas(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    yield from _to_weight_batches(*_sum_weight_batches(batches))


def _sum_weight_batches(batches: Iterator[pa.RecordBatch]) -> tuple[int, np.ndarray]:
    n_tokens, weighted_sum = 0, 0.0
    for row in (row for batch in batches for row in batch.to_pylist()):
        n_tokens = n_tokens + row["tokens"]
        weighted_sum = weighted_sum + np.frombuffer(row["weighted"])
    return n_tokens, weighted_sum


def _to_weight_batches(tokens: int, weighted: np.ndarray) -> Iterator[pa.RecordBatch]:
    if tokens:
        yield pa.record_batch({"tokens": [tokens], "weighted": [weighted.tobytes()]})


def _tokenise(texts: pa.Array) -> tuple[Words, np.ndarray, np.ndarray]:
    """Return the words, their unique tokens, and each word's index into those tokens.

    A token is a 64-bit hash of the word whose low bits depend only on the word's suffix.
    """
    words = split_words(texts, NON_SPACE)
    encoded = words.values.dictionary_encode()
    unique_words = encoded.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxh3_64_intdigest, unique_words), np.uint64, len(unique_words)
    )

    word_bytes = np.frombuffer(join_bytes(encoded.dictionary, b""), np.uint8)
    offsets = value_offsets(encoded.dictionary)
    suffix_hashes = np.zeros(len(unique_words), np.int64)
    for i in range(1, _SUFFIX_BYTES + 1):
        suffix_hashes = (
            suffix_hashes * 37 + word_bytes[np.maximum(offsets[1:] - i, offsets[:-1])]
        )
    unique_tokens = (
        hashes.view(np.int64) & -_SUFFIX_CLASSES | suffix_hashes % _SUFFIX_CLASSES
    )
    return words, unique_tokens, encoded.indices.to_numpy()


def _count_tokens(keys: pa.StructArray, texts: pa.Array) -> dict:
    _, unique_tokens, indices = _tokenise(texts)
    return {
        "token": unique_tokens,
        "count": np.bincount(indices, minlength=len(unique_tokens)),
    }


def _score_chunk(
    vocabulary: _Vocabulary, weights: np.ndarray, keys: pa.StructArray, texts: pa.Array
) -> dict:
    """Compute each document's partial score, which excludes the log counts of its `rare` tokens."""
    words, unique_tokens, indices = _tokenise(texts)
    classes, counts = vocabulary.look_up(unique_tokens)
    log_probs = WindowNetwork(weights).log_probabilities(
        ContextWindows(classes[indices], words.owners)
    )
    log_probs += np.log(np.maximum(counts, 1) / vocabulary.class_counts[classes])[
        indices
    ]
    rare_positions = np.flatnonzero((counts == 0)[indices])
    return {
        "doc_id": keys.field("doc_id"),
        "n_tokens": words.counts,
        "known": sum_segments(log_probs, words.bounds),
        "rare": list_array(
            unique_tokens[indices[rare_positions]],
            np.searchsorted(rare_positions, words.bounds),
        ),
    }
