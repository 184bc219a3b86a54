"""Load planning for multiple downloads from a single storage listing.

A listing has rows of (root_id, side, rel_path, size_bytes, modified_at). A root consists of one
download (side `input`) and its load output (side `output`).
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import coalesce, col, concat, expr, lead, lit, row_number

from shelfmark.sources.snapshot import PARTITION_PREFIX, RAW_SUFFIX

_OUTPUT_SUFFIX = ".parquet"
_ROOT_PARTITION = "."


def input_layouts(listing: DataFrame) -> DataFrame:
    """Return each root's layout (nested, flat or none) and file totals for a single-table load."""
    file_stats = (
        _with_file_attributes(listing)
        .groupBy("root_id")
        .agg(
            expr("bool_or(is_raw AND depth = 1) AS nested"),
            expr("count_if(is_raw) AS all_files"),
            expr("sum(raw_bytes) AS all_bytes"),
            expr("count_if(is_raw AND depth = 0) AS top_files"),
            expr("sum(IF(depth = 0, raw_bytes, 0)) AS top_bytes"),
        )
    )
    return file_stats.selectExpr(
        "root_id",
        "CASE WHEN nested THEN 'nested' WHEN top_files > 0 THEN 'flat' ELSE 'none' END AS layout",
        "IF(nested, all_files, top_files) AS files",
        "IF(nested, all_bytes, top_bytes) AS total_bytes",
    )


def input_partitions(listing: DataFrame) -> DataFrame:
    """List each root's date partitions in order, falling back to `.` for top-level raw files."""
    inputs = _with_file_attributes(listing).filter("side = 'input'")
    partitions = (
        inputs.filter("dated_folder IS NOT NULL OR (is_raw AND depth = 0)")
        .groupBy(
            "root_id",
            coalesce("dated_folder", lit(_ROOT_PARTITION)).alias("partition_name"),
        )
        .agg(
            expr("count_if(is_raw AND depth <= 1) AS gz_files"),
            expr("sum(IF(depth <= 1, raw_bytes, 0)) AS gz_bytes"),
        )
    )
    # The window has one row per date. `.` sorts first, so it is newest only if no dates exist.
    name_window = Window.partitionBy("root_id").orderBy("partition_name")
    return (
        partitions.withColumn(
            "is_newest", lead("partition_name").over(name_window).isNull()
        )
        .filter(col("is_newest") | (col("partition_name") != _ROOT_PARTITION))
        .withColumn("partition_no", row_number().over(name_window))
        .select(
            "root_id",
            "partition_name",
            "partition_no",
            "gz_files",
            "gz_bytes",
            "is_newest",
        )
    )


def restart_plan(listing: DataFrame) -> DataFrame:
    """Report whether each date partition's `<folder>.parquet` exists, is empty or is stale."""
    inputs = (
        _with_file_attributes(listing)
        .filter("side = 'input' AND dated_folder IS NOT NULL")
        .groupBy("root_id", col("dated_folder").alias("partition_name"))
        .agg(
            expr(
                "max(IF(is_raw AND depth = 1, modified_at, NULL)) AS input_modified_at"
            )
        )
        .withColumn("rel_path", concat("partition_name", lit(_OUTPUT_SUFFIX)))
    )
    outputs = listing.filter("side = 'output'")
    return inputs.join(outputs, ["root_id", "rel_path"], "left").selectExpr(
        "root_id",
        "partition_name",
        "IF(side IS NULL, 'pending', 'done') AS state",
        "size_bytes <=> 0 AS output_is_empty",
        "coalesce(input_modified_at > modified_at, false) AS input_is_newer",
    )


def _with_file_attributes(listing: DataFrame) -> DataFrame:
    is_raw_sql = f"side = 'input' AND endswith(rel_path, '{RAW_SUFFIX}')"
    return listing.selectExpr(
        "*",
        f"{is_raw_sql} AS is_raw",
        f"IF({is_raw_sql}, coalesce(size_bytes, 0), 0) AS raw_bytes",
        "length(rel_path) - length(replace(rel_path, '/')) AS depth",
        f"nullif(regexp_extract(rel_path, '^({PARTITION_PREFIX}[^/]*)/'), '') AS dated_folder",
    )
