"""Skew-resistant joins and ranking that work with any session configuration."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    pmod,
    row_number,
    shiftright,
    struct,
    xxhash64,
)

from shelfmark.session import get_shuffle_partitions
from shelfmark.sources.scratch import materialize


def salt_column(rows: DataFrame, spread_by: str) -> Column:
    """Hash `spread_by` to a salt in [0, shuffle partitions) that is stable across task retries."""
    return pmod(xxhash64(spread_by), lit(get_shuffle_partitions(rows.sparkSession)))


def salted_lookup_join(
    rows: DataFrame, lookup: DataFrame, join_key: str, spread_by: str
) -> DataFrame:
    """Left-join `rows` to a `lookup` table that has one row per `join_key`.

    Salting on `spread_by` distributes each key across all partitions, and lookup rows are
    replicated only for the salts that occur. `rows` is read twice, so it should be materialized.
    """
    salted = rows.withColumn("_salt", salt_column(rows, spread_by))
    replicated_lookup = (
        salted.select(join_key, "_salt").distinct().join(lookup, join_key)
    )
    return salted.join(replicated_lookup, [join_key, "_salt"], "left").drop("_salt")


class DistributedRanker:
    """Assigns 0-based ranks within each group without shuffling a whole group to one task.

    Rows are ordered by the low-cardinality `strata` columns, then by `draw`, a 64-bit hash. Each
    stratum is split into buckets by hash range. A running total of bucket counts gives each bucket
    an offset, and buckets are numbered independently, so ranks do not depend on the partitioning.

    `rows` holds the input rows with their `rank`. `counts` holds the `count` per group and stratum.
    """

    def __init__(
        self, rows: DataFrame, group_key: str, draw: str, strata: Sequence[str] = ()
    ):
        bucket_bits = get_shuffle_partitions(rows.sparkSession).bit_length()
        # Cast to the materialized (nullable) schema so the join and window below share one shuffle.
        stratum = struct(group_key, *strata).cast(
            rows.select(group_key, *strata).schema.toNullable()
        )
        bucket_columns = {
            "_stratum": stratum,
            "_slice": shiftright(draw, 64 - bucket_bits),
        }
        bucketed = rows.withColumns(bucket_columns)
        bucket_counts = materialize(bucketed.groupBy(*bucket_columns).count(), "slices")
        stratum_counts = bucket_counts.groupBy("_stratum").agg(
            F.sum("count").alias("count")
        )
        self.counts = stratum_counts.select("_stratum.*", "count")

        stratum_offset = _count_before(f"_stratum.{group_key}", "_stratum").alias(
            "_earlier"
        )
        bucket_offset = col("_earlier") + _count_before("_stratum", "_slice")
        offsets = bucket_counts.join(
            stratum_counts.select("_stratum", stratum_offset), "_stratum"
        ).select(*bucket_columns, bucket_offset.alias("_start"))
        rank = (
            col("_start")
            + row_number().over(Window.partitionBy(*bucket_columns).orderBy(draw))
            - 1
        )
        self.rows = bucketed.join(offsets, list(bucket_columns)).select(
            *rows.columns, rank.alias("rank")
        )


def _count_before(partition_by: str, order_by: str) -> Column:
    return F.sum("count").over(
        Window.partitionBy(partition_by).orderBy(order_by)
    ) - col("count")
