"""Hamming distance similarity search over 64-bit fingerprints using the pigeonring principle.

Split the bits into a ring of m segments. If two fingerprints differ in at most d bits, there is a
segment from which every chain of l consecutive segments differs in at most l * d / m bits (Qin and
Xiao, 2018). In addition, at least m - d segments match exactly, including the first of that chain.

Each combination of m - d segments therefore defines a hash table whose buckets yield candidate
pairs. The chain filter prunes those pairs before the full distance check. Oversized buckets are
split recursively on their remaining bits by the same argument, which bounds task size under skew
without missing any matches.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit

from shelfmark.functions.templates import let
from shelfmark.operators.graph import min_component_labels
from shelfmark.sources.frames import broadcast_if_small
from shelfmark.sources.scratch import Checkpoint, materialize

BITS = 64
MAX_DISTANCE = 8
MAX_BUCKET = 4096
_TYPICAL_BUCKET_SIZE = 32
_BUCKET_COLUMNS = ["mask", "bits"]


@dataclass(frozen=True)
class Pigeonring:
    distance: int
    segments: int

    @classmethod
    def sized_for(cls, count: int, distance: int) -> "Pigeonring":
        """Choose the fewest segments (and thus tables) that keep buckets small for `count` values."""
        if not 0 <= distance <= MAX_DISTANCE:
            raise ValueError(f"The distance must be from 0 to {MAX_DISTANCE} bits")
        segments = distance + 2
        while count > _TYPICAL_BUCKET_SIZE << BITS * (segments - distance) // segments:
            segments += 1
        return cls(distance, segments)

    @property
    def segment_masks(self) -> list[int]:
        bounds = [
            BITS * segment // self.segments for segment in range(self.segments + 1)
        ]
        return [(1 << end) - (1 << start) for start, end in zip(bounds, bounds[1:])]

    @property
    def table_masks(self) -> list[int]:
        return list(
            map(sum, combinations(self.segment_masks, self.segments - self.distance))
        )

    def has_viable_chain(self, differences: np.ndarray) -> np.ndarray:
        """Flag pairs where some chain over two thirds of the ring meets every prefix threshold."""
        masks = np.array(self.segment_masks, np.uint64)
        is_viable = np.zeros(len(differences), bool)
        for start in range(self.segments):
            candidates = np.flatnonzero(differences & masks[start] == 0)
            chain_distance = 0
            for length in range(2, 2 * self.segments // 3 + 1):
                segment_mask = masks[(start + length - 1) % self.segments]
                chain_distance = chain_distance + np.bitwise_count(
                    differences[candidates] & segment_mask
                )
                within_limit = chain_distance <= length * self.distance // self.segments
                candidates = candidates[within_limit]
                chain_distance = chain_distance[within_limit]
            is_viable[candidates] = True
        return is_viable


def find_hamming_edges(fingerprints: DataFrame, distance: int) -> DataFrame:
    """Return (src, dst) edges that span each connected component of `fingerprint` values.

    Two fingerprints are adjacent if they differ in at most `distance` bits.
    """
    distinct = Checkpoint(
        fingerprints.select("fingerprint").distinct(), "values", n=F.count("*")
    )
    ring = Pigeonring.sized_for(distinct.measured["n"], distance)
    table_masks = np.array(ring.table_masks, np.uint64).view(np.int64)
    members = _assign_buckets(distinct.rows, lit(table_masks))
    small_buckets = []
    while True:
        sizes = members.groupBy(_BUCKET_COLUMNS).count()
        splits = sizes.filter(col("count") > MAX_BUCKET).select(
            *_BUCKET_COLUMNS, _refine_masks(distance)
        )
        large_buckets = Checkpoint(splits, "large-buckets", n=F.count("*"))
        splits = broadcast_if_small(large_buckets.rows, large_buckets.measured["n"])
        small_buckets.append(members.join(splits, _BUCKET_COLUMNS, "left_anti"))
        if not large_buckets.measured["n"]:
            break
        rebucketed = _assign_buckets(
            members.join(splits, _BUCKET_COLUMNS), col("finer")
        )
        members = materialize(rebucketed.distinct(), "members")
    # Different splits can produce the same bucket, so deduplicate its members.
    members = (
        reduce(DataFrame.unionByName, small_buckets)
        .repartition(*_BUCKET_COLUMNS)
        .distinct()
    )
    sorted_members = members.sortWithinPartitions(*_BUCKET_COLUMNS)
    return sorted_members.mapInArrow(
        partial(_find_bucket_edges, ring), "src bigint, dst bigint"
    )


def _assign_buckets(rows: DataFrame, masks: Column) -> DataFrame:
    exploded = rows.select("fingerprint", explode(masks).alias("mask"))
    return exploded.selectExpr("mask", "fingerprint & mask AS bits", "fingerprint")


def _refine_masks(distance: int) -> Column:
    """Split the unmasked bits into distance + 1 parts and return the mask extended by each.

    Any pair within `distance` matches exactly on at least one part.
    """
    free_bits = f"filter(sequence(0, {BITS - 1}), bit -> bit_get(mask, bit) = 0)"
    part_bits = f"filter(free, (bit, place) -> place % {distance + 1} = part)"
    refined_mask = (
        f"aggregate({part_bits}, mask, (so_far, bit) -> so_far | shiftleft(1L, bit))"
    )
    masks = let(
        "free", free_bits, f"transform(sequence(0, {distance}), part -> {refined_mask})"
    )
    return expr(masks).alias("finer")


def _find_bucket_edges(
    ring: Pigeonring, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield edges for each batch, carrying over the last bucket since it may span batches."""
    carryover = np.empty((3, 0), np.int64)
    for batch in filter(len, batches):
        columns = [batch[name].to_numpy() for name in (*_BUCKET_COLUMNS, "fingerprint")]
        members = np.hstack([carryover, columns])
        bucket_ids = np.append(
            0, np.cumsum((members[:2, 1:] != members[:2, :-1]).any(axis=0))
        )
        carryover = members[:, bucket_ids == bucket_ids[-1]]
        yield _find_spanning_edges(ring, bucket_ids, members[2])


def _find_spanning_edges(
    ring: Pigeonring, bucket_ids: np.ndarray, values: np.ndarray
) -> pa.RecordBatch:
    """Compare each member with the later ones in its bucket and return at most one edge per member."""
    bits = values.view(np.uint64)
    indices = np.arange(len(values))
    n_following = np.searchsorted(bucket_ids, bucket_ids, "right") - 1 - indices
    left, roots = indices, indices
    for offset in range(1, n_following.max() + 1):
        left = left[n_following[left] >= offset]
        candidates = left[roots[left] != roots[left + offset]]
        differences = bits[candidates] ^ bits[candidates + offset]
        is_viable = ring.has_viable_chain(differences)
        matches = candidates[is_viable][
            np.bitwise_count(differences[is_viable]) <= ring.distance
        ]
        if len(matches):
            roots = min_component_labels(
                roots[matches], roots[matches + offset], len(values)
            )[roots]
    has_parent = roots != indices
    return pa.record_batch(
        {"src": values[has_parent], "dst": values[roots[has_parent]]}
    )
