"""Compute summary statistics for output tables by reading them back."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, count, explode, lit, map_from_arrays

from shelfmark.concurrency import run_concurrently
from shelfmark.contracts import Contract
from shelfmark.sources.frames import create_local_df
from shelfmark.sources.tables import WriteReport, read_table


def describe_tables(
    spark: SparkSession, contracts_by_path: Mapping[str, Contract]
) -> DataFrame:
    """Return the position, type, row count and non-null count of each table's contract columns."""

    def describe_table(path: str) -> list[tuple]:
        contract = contracts_by_path[path]
        df = read_table(spark, path).select(*contract.names)
        count_exprs = (f"count(`{name}`)" for name in df.columns)
        row_count, *non_null_counts = df.selectExpr("count(*)", *count_exprs).first()
        dtypes = dict(df.dtypes)
        return [
            (
                contract.entity,
                name,
                index + 1,
                field_type,
                dtypes[name],
                row_count,
                non_null_counts[index],
            )
            for index, (name, field_type) in enumerate(contract.fields)
        ]

    return create_local_df(
        spark,
        (
            row
            for rows in run_concurrently(spark, describe_table, contracts_by_path)
            for row in rows
        ),
        entity=str,
        field_name=str,
        field_no=int,
        field_type=str,
        column_type=str,
        records=int,
        non_null_values=int,
    )


def count_works(spark: SparkSession, reports: Mapping[str, WriteReport]) -> DataFrame:
    """Count the rows and distinct works in each derived table."""
    count_dfs = (
        report.read(spark).selectExpr(
            f"'{name}' AS table_name",
            "count(*) AS row_count",
            "count(DISTINCT work_id) AS distinct_works",
        )
        for name, report in reports.items()
    )
    return reduce(DataFrame.union, count_dfs)


def count_non_null_values(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return `row_count` and `non_null_values` for each `table_name` and `column_name`."""

    def count_by_column(name: str, df: DataFrame) -> DataFrame:
        non_null_counts = map_from_arrays(
            lit(df.columns), array(*map(count, df.columns))
        )
        totals_df = df.agg(
            count("*").alias("row_count"), non_null_counts.alias("filled")
        )
        exploded_counts = explode("filled").alias("column_name", "non_null_values")
        return totals_df.select(
            lit(name).alias("table_name"), "row_count", exploded_counts
        )

    return reduce(DataFrame.union, map(count_by_column, tables, tables.values()))
