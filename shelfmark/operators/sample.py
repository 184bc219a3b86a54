"""Sample raw records for profiling by taking the first records of selected folders."""

from collections.abc import Callable, Sequence
from datetime import date
from typing import TypeVar

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, when

from shelfmark.operators.ranking import top_n_per_group
from shelfmark.operators.records import is_object
from shelfmark.sources.frames import create_lookup_df

SAMPLE_SIZE = 1000
_EARLY_FOLDERS = 3

Folder = TypeVar("Folder")
Budget = Callable[[Sequence[Folder], int], dict[Folder, int]]


def newest_only(folders: Sequence[Folder], size: int) -> dict[Folder, int]:
    """Allocate the entire sample to the last of the sorted folders."""
    return {folders[-1]: size}


def both_ends(folders: Sequence[Folder], size: int) -> dict[Folder, int]:
    """Allocate half the sample to the newest folder and the rest to up to three of the earliest.

    This captures fields that have since been dropped as well as new ones. A folder's unused quota
    is not reallocated.
    """
    *older, newest = folders
    earliest = older[:_EARLY_FOLDERS]
    return {folder: (size + 1) // 2 // len(earliest) for folder in earliest} | {
        newest: size // 2
    }


def sample_lines(
    lines: DataFrame, allocate_quotas: Budget, size: int = SAMPLE_SIZE
) -> DataFrame:
    """Sample each entity's records from a table of raw lines."""
    folder_keys = ["entity", "folder_date"]
    # Safe to collect: there is one date per download and entity, regardless of the record count.
    folder_dates = (
        lines.select(*folder_keys)
        .distinct()
        .groupBy("entity")
        .agg(collect_list("folder_date"))
    )
    quotas = [
        (entity, day, quota)
        for entity, dates in folder_dates.collect()
        for day, quota in allocate_quotas(sorted(dates), size).items()
    ]
    selected_lines = lines.filter(
        col("folder_date").isin({day for _, day, _ in quotas})
    )
    quota_lookup = create_lookup_df(
        lines.sparkSession, quotas, entity=str, folder_date=date, quota=int
    )
    # Depending on `quota` prevents pushdown, so parsing runs after the join, on selected folders only.
    records = selected_lines.join(quota_lookup, folder_keys).filter(
        when(col("quota") > 0, is_object())
    )
    ranked = top_n_per_group(records, folder_keys, ["file_name", "line_no"], size)
    return ranked.filter("place <= quota").select(*lines.columns)
