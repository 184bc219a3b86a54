"""Sample the first records of raw folders without a full scan."""

from bisect import bisect_right
from collections.abc import Callable, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, greatest, lit, size, sort_array

from shelfmark.session import limit_per_task
from shelfmark.sources.files import StoredFile
from shelfmark.sources.frames import create_lookup_df
from shelfmark.sources.snapshot import read_numbered_lines

# Initial estimate of the size of a gzipped record.
_RECORD_BYTES = 1 << 10
_READ_GROWTH_FACTOR = 8
# The largest limit that Spark accepts.
_MAX_LIMIT = 2**31 - 1


class Quota(NamedTuple):
    """The number of records to sample from an ordered sequence of files."""

    files: Sequence[StoredFile]
    records: int


def read_first_records(
    spark: SparkSession,
    quotas: Sequence[Quota],
    filter_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return the first raw lines that pass `filter_fn` for each quota.

    Only the leading files are opened, and the last of them is read partially. The scan expands
    while a quota is unmet, so cost scales with the sample size rather than the folder size. The
    scan shuffles only line numbers to find a cutoff line for each file. The records up to that
    line are then read without being shuffled.
    """
    last_lines, pending, read_factor = {}, list(quotas), 1
    while pending:
        limits_by_quota = [_plan_read_limits(quota, read_factor) for quota in pending]
        record_counts, new_last_lines = _scan_for_records(
            spark, pending, limits_by_quota, filter_fn
        )
        last_lines |= new_last_lines
        pending = [
            quota
            for index, (quota, limits) in enumerate(zip(pending, limits_by_quota))
            if record_counts.get(index, 0) < quota.records and any(limits.values())
        ]
        read_factor *= _READ_GROWTH_FACTOR
    return filter_fn(_read_file_heads(spark, last_lines))


def _plan_read_limits(quota: Quota, read_factor: int) -> dict[StoredFile, int | None]:
    """Map each file to be read to its line limit, or to None to read it in full."""
    cumulative_sizes = list(accumulate(file.size for file in quota.files))
    num_full = bisect_right(
        cumulative_sizes, quota.records * _RECORD_BYTES * read_factor
    )
    partial = dict.fromkeys(
        quota.files[num_full : num_full + 1], 2 * quota.records * read_factor
    )
    return dict.fromkeys(quota.files[:num_full]) | partial


def _scan_for_records(
    spark: SparkSession,
    quotas: Sequence[Quota],
    limits_by_quota: Sequence[dict[StoredFile, int | None]],
    filter_fn: Callable[[DataFrame], DataFrame],
) -> tuple[dict[int, int], dict[StoredFile, int]]:
    """Return the record count per quota index and the last line number needed from each file."""
    line_limits = {
        file: limit for limits in limits_by_quota for file, limit in limits.items()
    }
    quota_rows = [
        (file.path, index, file_index, quota.records)
        for index, (quota, limits) in enumerate(zip(quotas, limits_by_quota))
        for file_index, file in enumerate(limits)
    ]
    quotas_df = create_lookup_df(
        spark, quota_rows, file_path=str, quota=int, turn=int, wanted=int
    )
    running_total = F.sum(size("kept")).over(
        Window.partitionBy("quota").orderBy("turn")
    )
    cutoffs_df = (
        filter_fn(_read_file_heads(spark, line_limits))
        .groupBy("file_path")
        .agg(sort_array(collect_list("position")).alias("kept"))
        .join(quotas_df, "file_path")
        .withColumn(
            "taken", size("kept") - greatest(running_total - col("wanted"), lit(0))
        )
        .filter("taken > 0")
        .selectExpr("quota", "turn", "taken", "element_at(kept, int(taken))")
    )
    record_counts, last_lines = {}, {}
    for index, file_index, num_sampled, last_line in cutoffs_df.collect():
        record_counts[index] = record_counts.get(index, 0) + num_sampled
        last_lines[quotas[index].files[file_index]] = last_line
    return record_counts, last_lines


def _read_file_heads(
    spark: SparkSession, line_limits: dict[StoredFile, int | None]
) -> DataFrame:
    full_read_paths = [
        file.path for file, limit in line_limits.items() if limit is None
    ]
    lines = read_numbered_lines(spark, full_read_paths)
    if partial_reads := {
        file.path: limit for file, limit in line_limits.items() if limit
    }:
        max_lines = min(max(partial_reads.values()), _MAX_LIMIT)
        lines = lines.union(
            limit_per_task(read_numbered_lines(spark, partial_reads), max_lines)
        )
    limit_rows = [(file.path, limit) for file, limit in line_limits.items()]
    joined = lines.join(
        create_lookup_df(spark, limit_rows, file_path=str, head=int), "file_path"
    )
    return joined.filter("head IS NULL OR position <= head").drop("head")
