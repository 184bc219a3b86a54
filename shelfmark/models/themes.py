"""Unsupervised theme discovery in abstracts using non-negative matrix factorization (NMF).

The document-term matrix is factorized by alternating least squares, with negative weights
clipped to zero (Berry et al., "Algorithms and applications for approximate nonnegative matrix
factorization", 2007). Words are hashed into a fixed number of features, so the vocabulary needs no
size limit and the model stays at 10 MB. In each pass, tasks fit theme weights for their abstracts
and emit partial sums for the features they encounter. Only those sums are shuffled.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, col, explode, expr, get, lit, struct

from shelfmark.functions.abstracts import rebuild_abstract
from shelfmark.functions.templates import string_literal
from shelfmark.functions.words import words
from shelfmark.operators.works import current_works
from shelfmark.shipping import register_module_by_value
from shelfmark.sources.scratch import Checkpoint

register_module_by_value(__name__)

NUM_THEMES = 20

_NUM_HASHED_FEATURES = 1 << 16
_FEATURE_SQL = f"pmod(hash(word), {_NUM_HASHED_FEATURES})"
_TOP_WORDS_PER_THEME = 8
_RIDGE = 1e-3 * np.eye(NUM_THEMES)


def discover_themes(
    works: DataFrame,
    max_doc_fraction: float = 0.1,
    min_doc_count: int = 3,
    max_passes: int = 10,
    tolerance: float = 0.01,
    seed: int = 0,
) -> DataFrame:
    """Return a `theme_mix` that sums to 1 for each current work with words in its abstract.

    `main_theme` is the zero-based index of the largest weight; `main_theme_words` are its top words.
    Both are null, and the mix is uniform, if none of the abstract's words contributes to a theme.

    Words in more than `max_doc_fraction` of the abstracts are dropped as stop words, and features in
    fewer than `min_doc_count` as noise. Training stops early once no theme changes by more than
    `tolerance`.
    """
    abstracts = current_works(
        works, abstract=rebuild_abstract("abstract_inverted_index")
    )
    tokenized = abstracts.select(
        "work_id", array_distinct(words("abstract")).alias("words")
    )
    corpus = Checkpoint(tokenized, "corpus", size=expr("count_if(size(words) > 0)"))
    num_docs = corpus.measured["size"]
    word_counts = (
        corpus.rows.select(explode("words").alias("word")).groupBy("word").count()
    )
    doc_frequencies = Checkpoint(
        word_counts.withColumn("feature", expr(_FEATURE_SQL)), "word_counts"
    )

    # Safe to collect: there are at most (mean words per abstract) / `max_doc_fraction` stop words.
    is_stop_word = col("count") > max(num_docs * max_doc_fraction, min_doc_count)
    stop_words = [
        "",
        *(row.word for row in doc_frequencies.rows.filter(is_stop_word).collect()),
    ]
    filtered_words_sql = f"filter(words, word -> word NOT IN ({', '.join(map(string_literal, stop_words))}))"
    hashed_words_sql = f"array_distinct(transform({filtered_words_sql}, word -> {_FEATURE_SQL})) AS words"
    corpus = corpus.replaced_by(
        corpus.rows.filter("size(words) > 0").selectExpr("work_id", hashed_words_sql)
    )

    vocabulary = doc_frequencies.rows.filter(~is_stop_word)
    model = _ThemeModel(_compute_idf(vocabulary, num_docs, min_doc_count), seed)
    for _ in range(max_passes):
        partial_sums = corpus.rows.select("words").mapInArrow(
            partial(_sum_by_feature, model), "row bigint, sums array<double>"
        )
        sum_exprs = (expr(f"sum(sums[{theme}])") for theme in range(NUM_THEMES))
        row_indices, *sums = (
            partial_sums.groupBy("row").agg(*sum_exprs).toArrow().columns
        )
        if model.refit(row_indices.to_numpy(), np.column_stack(sums)) <= tolerance:
            break
    descriptions = _describe_themes(model.leading_features(), vocabulary)
    doc_frequencies.discard()

    schema = "work_id string, weights array<double>"
    weights = corpus.rows.mapInArrow(partial(_infer_theme_weights, model), schema)
    main_theme = expr(
        "IF(total > 0, int(array_position(weights, array_max(weights))) - 1, NULL)"
    )
    return weights.withColumn(
        "total", expr("aggregate(weights, 0D, (a, b) -> a + b)")
    ).select(
        "work_id",
        main_theme.alias("main_theme"),
        get(lit(descriptions), main_theme).alias("main_theme_words"),
        expr(
            f"transform(weights, w -> IF(total > 0, w / total, 1 / {NUM_THEMES})) AS theme_mix"
        ),
    )


def _compute_idf(
    vocabulary: DataFrame, num_docs: int, min_doc_count: int
) -> np.ndarray:
    """Return each feature's inverse document frequency, or 0 for features below `min_doc_count`."""
    feature_counts = vocabulary.groupBy("feature").agg(F.sum("count").alias("count"))
    frequent_features = feature_counts.filter(col("count") >= min_doc_count).toArrow()
    idf = np.zeros(_NUM_HASHED_FEATURES)
    idf[frequent_features["feature"].to_numpy()] = np.log1p(
        num_docs / frequent_features["count"].to_numpy()
    )
    return idf


def _describe_themes(
    theme_features: list[list[int]], vocabulary: DataFrame
) -> list[str]:
    """Describe each theme by mapping its hashed features to their most frequent words."""
    candidate_words = vocabulary.filter(col("feature").isin(sum(theme_features, [])))
    most_frequent_word = F.max(struct("count", "word"))["word"]
    word_by_feature = dict(
        candidate_words.groupBy("feature").agg(most_frequent_word).collect()
    )
    return [
        " ".join(word_by_feature[feature] for feature in features)
        for features in theme_features
    ]


class _ThemeModel:
    """NMF model holding the loading of each active feature on each theme."""

    def __init__(self, idf: np.ndarray, seed: int):
        self.features = pa.array(np.flatnonzero(idf), pa.int32())
        self.rarity = idf[idf > 0]
        self._set(np.random.default_rng(seed).random((NUM_THEMES, len(self.features))))

    def _set(self, loadings: np.ndarray) -> None:
        self.loadings = loadings / np.linalg.norm(loadings, axis=1, keepdims=True).clip(
            1e-12
        )

    def cells(
        self, abstracts: pa.ListArray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the document-term matrix as COO (row, column, value) arrays, L2-normalized by row."""
        feature_positions = pc.index_in(abstracts.flatten(), self.features)
        doc_idx = (
            pc.list_parent_indices(abstracts)
            .filter(feature_positions.is_valid())
            .to_numpy()
        )
        feature_idx = feature_positions.drop_null().to_numpy()
        norms = np.sqrt(np.bincount(doc_idx, self.rarity[feature_idx] ** 2)).clip(1e-12)
        return doc_idx, feature_idx, self.rarity[feature_idx] / norms[doc_idx]

    def weights(self, entries: tuple[np.ndarray, ...], num_docs: int) -> np.ndarray:
        """Solve for the theme-by-document weights that best fit the sparse matrix `entries`."""
        doc_idx, feature_idx, values = entries
        projections = [
            np.bincount(doc_idx, values * theme[feature_idx], num_docs)
            for theme in self.loadings
        ]
        return np.linalg.solve(
            self.loadings @ self.loadings.T + _RIDGE, projections
        ).clip(0)

    def refit(self, row_indices: np.ndarray, totals: np.ndarray) -> float:
        """Refit the loadings to all abstracts using the aggregated output of `_sum_by_feature`.

        Return the largest L2 change in any theme's loadings.
        """
        sums = np.zeros((NUM_THEMES + len(self.features), NUM_THEMES))
        previous_loadings = self.loadings
        sums[row_indices] = totals
        self._set(
            np.linalg.solve(sums[:NUM_THEMES] + _RIDGE, sums[NUM_THEMES:].T).clip(0)
        )
        return np.linalg.norm(self.loadings - previous_loadings, axis=1).max()

    def leading_features(self) -> list[list[int]]:
        def get_top_indices(theme: np.ndarray) -> np.ndarray:
            return np.argsort(-theme)[
                : min(np.count_nonzero(theme), _TOP_WORDS_PER_THEME)
            ]

        return [
            self.features.take(get_top_indices(theme)).to_pylist()
            for theme in self.loadings
        ]


def _sum_by_feature(
    model: _ThemeModel, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's nonzero sums: the weights' Gram matrix, then feature-weight products."""
    sums = np.zeros((NUM_THEMES + len(model.features), NUM_THEMES))
    for batch in batches:
        doc_idx, feature_idx, values = entries = model.cells(batch["words"])
        weights = model.weights(entries, len(batch))
        sums[:NUM_THEMES] += weights @ weights.T
        for theme, doc_weights in enumerate(weights):
            sums[NUM_THEMES:, theme] += np.bincount(
                feature_idx, values * doc_weights[doc_idx], len(model.rarity)
            )
    nonzero_rows = np.flatnonzero(sums.any(axis=1))
    yield pa.record_batch(
        {"row": nonzero_rows, "sums": _to_list_array(sums[nonzero_rows])}
    )


def _infer_theme_weights(
    model: _ThemeModel, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        weights = model.weights(model.cells(batch["words"]), len(batch))
        yield pa.record_batch(
            {"work_id": batch["work_id"], "weights": _to_list_array(weights.T)}
        )


def _to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * NUM_THEMES, matrix.ravel()
    )
