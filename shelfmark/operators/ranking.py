"""Deduplication and top-N selection for arbitrarily large groups."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, desc, row_number, spark_partition_id


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the row with the highest `order_by` values for each key; nulls rank lowest.

    Spark applies the limit in every task before the shuffle, so each task shuffles at most one row
    per key, regardless of skew.
    """
    window = Window.partitionBy(*keys).orderBy(*map(desc, order_by))
    return (
        df.withColumn("_age", row_number().over(window)).filter("_age = 1").drop("_age")
    )


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first `n` rows of each group, with their 1-based rank in `place`.

    Rows are first limited within salt buckets, so the task that ranks a group sees at most `n`
    rows per bucket. The salt comes from the partition id, so each task can drop excess rows before
    the shuffle, and a retried task assigns the same salt.
    """

    def take_top_n(candidates: DataFrame, *partition_keys: str) -> DataFrame:
        rank = row_number().over(Window.partitionBy(*partition_keys).orderBy(*order_by))
        return candidates.withColumn("place", rank).filter(col("place") <= n)

    num_buckets = df.sparkSession.sparkContext.defaultParallelism
    salted = df.withColumn("_slice", spark_partition_id() % num_buckets)
    return take_top_n(take_top_n(salted, *keys, "_slice").drop("_slice"), *keys)
