"""Mix sources to target weights by systematic sampling (Madow, 1949).

A source's documents get consecutive intervals, each as long as its expected number of copies. The
intervals are shifted by one random offset, and a document is sampled once per integer in its
interval. Documents are sorted by size, so a source misses its target by less than the size of its
largest document.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    expr,
    floor,
    greatest,
    least,
    lit,
    regexp_count,
    row_number,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from shelfmark.llm.rows import pack_rows, text_column, unpack_rows
from shelfmark.llm.text import NON_SPACE
from shelfmark.operators.skew import DistributedRanker
from shelfmark.sources.frames import broadcast_if_small
from shelfmark.sources.scratch import Checkpoint


def word_count() -> Column:
    return regexp_count(text_column(), lit(f"{NON_SPACE}+")).cast("long")


def assign_cyclic_weights(
    docs: DataFrame, cycle: Sequence[float] = (1, 2, 3)
) -> DataFrame:
    """Assign each `source` a `weight` from `cycle` round-robin, in code point order, nulls last."""
    source_idx = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    weight = lit([float(value) for value in cycle])[source_idx % len(cycle)]
    return docs.select("source").distinct().withColumn("weight", weight)


class SourceMix:
    """A resampling of `docs` in which each `source` contributes in proportion to its weight.

    `weights` has (source, weight) rows. Null is treated as a regular source, and a source with no
    positive weight or with zero size is not sampled. The mix is `scale` times the total input
    size, measured by `size` (word count by default; null counts as 0). No document is sampled more
    than `max_copies` times: a source's shortfall is redistributed to the others by weight, and if
    all are at capacity, the mix is smaller. Duplicate rows are sampled as separate documents. The
    result is deterministic for a given `seed`, regardless of partitioning.
    """

    def __init__(
        self,
        docs: DataFrame,
        weights: DataFrame,
        size: Column | None = None,
        scale: float = 1.0,
        max_copies: int = 3,
        seed: int = 0,
    ):
        packed_docs = pack_rows(
            docs,
            source=struct(col("source").alias("source")),
            size=coalesce(
                (word_count() if size is None else size).cast("long"), lit(0)
            ),
            draw=xxhash64("doc_id", lit(seed)),
        )
        ranker = DistributedRanker(packed_docs, "source", "draw", strata=["size"])
        targets = _compute_source_targets(ranker.counts, weights, scale, max_copies)
        self._rows = ranker.rows.join(targets, "source").withColumn(
            "copies", _copy_count(seed)
        )

    def plan(self) -> DataFrame:
        """Return one row per document, with `size`, `source_size`, `target` and `copies`."""
        return unpack_rows(self._rows, "size", "source_size", "target", "copies")

    def documents(self) -> DataFrame:
        """Return one row per sampled copy of each document, with only the input columns."""
        exploded = self._rows.selectExpr("row", "explode(array_repeat(0, copies))")
        return unpack_rows(exploded)


def _compute_source_targets(
    counts: DataFrame, weights: DataFrame, scale: float, max_copies: int
) -> DataFrame:
    """Compute each source's target size: its weight times a shared multiplier, capped at capacity.

    Each iteration redistributes the shortfall of capped sources, until no new source is capped.
    """
    source_sizes = counts.groupBy("source").agg(
        expr("sum(size * count) AS source_size")
    )
    source_weights = weights.groupBy(struct("source").alias("source")).agg(
        F.sum("weight").alias("weight")
    )
    sources = Checkpoint(
        source_sizes.join(source_weights, "source", "left").withColumn(
            "weight", greatest("weight", lit(0.0))
        ),
        "sources",
        count=count("*"),
        size=F.sum("source_size"),
        weight=F.sum("weight"),
    )
    capacity = col("source_size") * float(max_copies)
    total_target = scale * (sources.measured["size"] or 0)
    multiplier = 0.0
    capped_size = 0.0
    uncapped_weight = sources.measured["weight"]
    while (
        uncapped_weight
        and (next_multiplier := (total_target - capped_size) / uncapped_weight)
        > multiplier
    ):
        multiplier = next_multiplier
        is_capped = capacity <= col("weight") * multiplier
        capped_size, uncapped_weight = sources.rows.agg(
            F.sum(when(is_capped, capacity).otherwise(0)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
    target = least(capacity, col("weight") * multiplier).alias("target")
    targets = sources.rows.select("source", "source_size", target)
    return broadcast_if_small(targets, sources.measured["count"])


def _copy_count(seed: int) -> Column:
    """Count the integers between the cumulative expected copies before and after a document.

    All documents in a source have the same expected count, so the cumulative sums are multiples of
    the rank. The integer part is split off first, so rounding error can never add an extra copy.
    """
    expected_copies = coalesce(try_divide("target", "source_size"), lit(0.0))
    base_copies = floor(expected_copies)
    fraction = expected_copies % 1
    offset = shiftrightunsigned(xxhash64("source", lit(seed)), 32) / 2**32
    before, after = (floor(offset + fraction * (col("rank") + step)) for step in (0, 1))
    return (base_copies + least(after - before, lit(1))).cast("int")
