"""Sharding by consistent hashing with bounded loads (Mirrokni, Thorup and Zadimoghaddam, 2018).

Each shard has many virtual nodes on a 64-bit hash ring. A row is assigned to the first node
clockwise from its key whose shard has spare capacity. Rows are assigned in ring order, and all rows
in an arc between adjacent nodes share a probe sequence, so the row counts per arc fully determine
the assignment. Only those counts are collected to the driver; each row's shard is derived from its
rank within the arc.
"""

import math
from collections.abc import Iterator, Mapping
from hashlib import blake2b
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import xxhash64

from shelfmark.functions.templates import apply_sql_template, let
from shelfmark.llm.rows import pack_rows, text_column, unpack_rows
from shelfmark.operators.skew import DistributedRanker
from shelfmark.sources.frames import create_lookup_df


class _SlotRange(NamedTuple):
    """Assignment of an arc's rows with ranks in [`low`, `high`) to consecutive slots of a shard."""

    arc: int
    low: int
    high: int
    shard: int
    first_slot: int


class HashRing:
    """Consistent hash ring where arc i runs from node i - 1 (exclusive) to node i (inclusive)."""

    def __init__(self, shards: int, virtual_nodes: int):
        if shards < 1 or virtual_nodes < 1:
            raise ValueError("A ring needs at least one shard and one node per shard")
        self.shards = shards
        nodes = (
            (_ring_position(s, node), s)
            for s in range(shards)
            for node in range(virtual_nodes)
        )
        self.points, self.owners = zip(*sorted(nodes))

    def arc_of(self, position: Column) -> Column:
        """Find the arc containing a ring position using binary search."""
        n_nodes = len(self.points)
        points = (
            f"CAST(split('{','.join(map(str, self.points))}', ',') AS array<bigint>)"
        )
        steps = ", ".join(
            str(1 << bit) for bit in reversed(range(n_nodes.bit_length()))
        )

        def build_sql(position_sql: str) -> str:
            advance = f"IF(get(points, passed + step - 1) < {position_sql}, passed + step, passed)"
            search = (
                f"aggregate(array({steps}), 0, (passed, step) -> {advance}) % {n_nodes}"
            )
            return let("points", points, search)

        return apply_sql_template(position, build_sql)

    def place(self, counts: Mapping[int, int], slack: float) -> Iterator[_SlotRange]:
        """Assign each arc's rows to shards, overflowing clockwise when a shard reaches capacity."""
        total = sum(counts.values())
        base_capacity, remainder = divmod(total + math.ceil(total * slack), self.shards)
        loads = [0] * self.shards
        for arc, count in sorted(counts.items()):
            n_assigned, node = 0, arc
            while n_assigned < count:
                shard = self.owners[node % len(self.owners)]
                if n_rows := min(
                    count - n_assigned,
                    base_capacity + (shard < remainder) - loads[shard],
                ):
                    yield _SlotRange(
                        arc, n_assigned, n_assigned + n_rows, shard, loads[shard]
                    )
                    loads[shard] += n_rows
                    n_assigned += n_rows
                node += 1


def assign_shards(
    docs: DataFrame,
    shards: int,
    key: Column | str | None = None,
    virtual_nodes: int = 128,
    slack: float = 0.0,
) -> DataFrame:
    """Add each row's `shard` and its `slot`, a contiguous zero-based index within the shard.

    No shard gets more than 1 + `slack` times the mean row count, rounded up. With zero slack, counts
    differ by at most one; with positive slack, fewer rows move when shards or rows are added.

    Rows with the same `key` (the text by default) hash to the same ring position. They share a shard
    unless it reaches capacity partway through their arc, so shards stay balanced even with a hot
    key. Null keys are treated like any other key, and duplicate rows each get their own slot.
    """
    if slack < 0:
        raise ValueError("The slack cannot be negative")
    ring = HashRing(shards, virtual_nodes)
    position = xxhash64(text_column() if key is None else key)
    rows = pack_rows(docs, arc=ring.arc_of(position), draw=xxhash64("doc_id", position))
    ranker = DistributedRanker(rows, "arc", "draw")
    slot_ranges = list(ring.place(dict(ranker.counts.collect()), slack))
    sharded = (
        ranker.rows.join(
            create_lookup_df(
                docs.sparkSession, slot_ranges, **_SlotRange.__annotations__
            ),
            "arc",
        )
        .filter("rank >= low AND rank < high")
        .selectExpr("row", "int(shard) AS shard", "first_slot + rank - low AS slot")
    )
    return unpack_rows(sharded, "shard", "slot")


def write_shards(sharded: DataFrame, output_path: str) -> None:
    """Write a new Parquet table partitioned by shard, with slot order following file name order."""
    sharded.sort("shard", "slot").write.partitionBy("shard").parquet(output_path)


def _ring_position(shard: int, node: int) -> int:
    digest = blake2b(f"{shard}/{node}".encode(), digest_size=8).digest()
    return int.from_bytes(digest, "big", signed=True)
