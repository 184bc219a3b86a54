"""Identify the language of documents and reject low-confidence predictions.

The classifier is fitted on a bounded sample of labelled rows. Its size is fixed, at most 17 MB, so
it is serialized with the tasks and prediction needs no shuffle.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    lit,
    octet_length,
    row_number,
    struct,
    when,
    xxhash64,
)

from shelfmark.llm.rows import pack_rows, text_column, make_text_udf, unpack_rows
from shelfmark.llm.subword_classifier import SubwordClassifier
from shelfmark.session import with_tuned_session
from shelfmark.sources.frames import create_lookup_df

UNDETERMINED = "und"
MIN_CONFIDENCE = 0.5
SAMPLE_ROWS = 8_000
SAMPLE_BYTES = 8 << 20
MAX_LANGUAGES = 1_000

_PREDICTION_SCHEMA = "struct<lang_pred: string, score: double, rejected: boolean>"


@dataclass(frozen=True)
class LanguageIdentifier:
    languages: list[str]
    classifier: SubwordClassifier | None

    @classmethod
    def fit(
        cls,
        labelled_docs: DataFrame,
        sample_rows: int = SAMPLE_ROWS,
        sample_bytes: int = SAMPLE_BYTES,
        seed: int = 0,
    ) -> "LanguageIdentifier":
        """Train on `text` and `lang`, ignoring rows with a null label or no letters.

        The sample has at most `sample_rows` full texts, and at most `sample_bytes` plus one text
        per language. Both limits are split equally across languages, and texts are deduplicated.
        """
        sample = _sample_by_language(labelled_docs, sample_rows, sample_bytes, seed)
        if not len(sample):
            return cls([], None)
        languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
        classifier = SubwordClassifier.fit(
            sample["text"].combine_chunks(), labels, seed
        )
        return cls(languages.tolist(), classifier)

    def identify(
        self, docs: DataFrame, min_confidence: float = MIN_CONFIDENCE
    ) -> DataFrame:
        """Add `lang_pred`, its calibrated probability `score`, and a `rejected` flag.

        A text is rejected if its score is below `min_confidence`, or if its fraction of subwords
        seen in training is under half the typical value, as with an unseen script. Null texts and
        texts without letters are `und`, score 0 and are rejected. If the training sample was empty,
        all texts are `und` with score 0, but those with letters are not rejected.
        """
        predictions = pack_rows(
            with_tuned_session(docs), verdict=self._verdict(min_confidence)
        )
        return unpack_rows(
            predictions.select("row", "verdict.*"), "lang_pred", "score", "rejected"
        )

    def drop_rejected(
        self, docs: DataFrame, min_confidence: float = MIN_CONFIDENCE
    ) -> DataFrame:
        """Drop the rows that `identify` rejects, returning only the input columns."""
        return with_tuned_session(docs).filter(
            ~self._verdict(min_confidence)["rejected"]
        )

    def _verdict(self, min_confidence: float) -> Column:
        fallback = struct(lit(UNDETERMINED), lit(0.0), ~_has_letter()).cast(
            _PREDICTION_SCHEMA
        )
        if self.classifier is None:
            return fallback
        classify = partial(_classify, self.classifier, self.languages, min_confidence)
        prediction = make_text_udf(classify, _PREDICTION_SCHEMA)(text_column())
        return when(_has_letter(), prediction).otherwise(fallback)


def _classify(
    classifier: SubwordClassifier,
    languages: list[str],
    min_confidence: float,
    texts: pa.Array,
) -> pa.StructArray:
    label, probability, subword_coverage = classifier.predict(texts)
    rejected = (probability < min_confidence) | (
        subword_coverage < classifier.usual_familiarity / 2
    )
    columns = [pa.array(languages).take(label), probability, rejected]
    return pa.StructArray.from_arrays(columns, ["lang_pred", "score", "rejected"])


def _has_letter() -> Column:
    return text_column().rlike(r"\p{L}")


def _sample_by_language(
    labelled_docs: DataFrame, max_rows: int, max_bytes: int, seed: int
) -> pa.Table:
    """Sample each language's lowest-hash texts, prefiltering by rate to keep the shuffle small."""
    candidates = labelled_docs.filter(col("lang").isNotNull() & _has_letter()).select(
        col("lang").cast("string"),
        "text",
        (xxhash64("text", lit(seed)) / 2.0**64 + 0.5).alias("draw"),
    )
    lang_counts = (
        candidates.groupBy("lang")
        .agg(approx_count_distinct("draw"))
        .take(MAX_LANGUAGES + 1)
    )
    if len(lang_counts) > min(MAX_LANGUAGES, max_rows):
        raise ValueError(
            f"There are more than {min(MAX_LANGUAGES, max_rows)} languages"
        )
    row_quota, byte_quota = (
        limit // max(len(lang_counts), 1) for limit in (max_rows, max_bytes)
    )
    sampling_rates = [
        (language, (row_quota + 20) / max(count, 1)) for language, count in lang_counts
    ]
    lang_window = Window.partitionBy("lang").orderBy("draw")
    text_bytes = octet_length("text")
    return (
        candidates.join(
            create_lookup_df(
                labelled_docs.sparkSession, sampling_rates, lang=str, rate=float
            ),
            "lang",
        )
        .filter("draw < rate")
        .dropDuplicates(["lang", "draw"])
        .withColumn("place", row_number().over(lang_window))
        .withColumn("bytes_before", F.sum(text_bytes).over(lang_window) - text_bytes)
        .filter((col("place") <= row_quota) & (col("bytes_before") < byte_quota))
        .select("lang", "text", "draw")
        .toArrow()
        .sort_by([("draw", "ascending"), ("lang", "ascending")])
    )
