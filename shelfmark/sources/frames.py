"""Helpers for small DataFrames of job metadata, such as reports, quotas and declared fields."""

from collections.abc import Iterable, Sequence
from dataclasses import astuple, fields
from datetime import date
from typing import get_args

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

_ARROW_TYPES = {
    str: pa.string(),
    int: pa.int64(),
    float: pa.float64(),
    date: pa.date32(),
}
_MAX_BROADCAST_ROWS = 100_000


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], /, **columns: type
) -> DataFrame:
    """Create a DataFrame from local rows via Arrow, so reading it needs no Python worker."""
    schema = pa.schema(
        {name: _ARROW_TYPES[py_type] for name, py_type in columns.items()}
    )
    table = pa.Table.from_pylist([dict(zip(columns, row)) for row in rows], schema)
    return spark.createDataFrame(table)


def create_lookup_df(
    spark: SparkSession, rows: Sequence[Sequence], /, **columns: type
) -> DataFrame:
    """Create a lookup DataFrame for joins, with a broadcast hint if it is small enough."""
    return broadcast_if_small(create_local_df(spark, rows, **columns), len(rows))


def broadcast_if_small(rows: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint if `row_count` is within the broadcast limit. Assumes narrow rows."""
    return broadcast(rows) if row_count <= _MAX_BROADCAST_ROWS else rows


def dataclasses_to_df(
    spark: SparkSession, dataclass_type: type, instances: Iterable
) -> DataFrame:
    """Create a DataFrame with one row per instance of `dataclass_type`."""
    columns = {
        field.name: (*get_args(field.type), field.type)[0]
        for field in fields(dataclass_type)
    }
    return create_local_df(spark, map(astuple, instances), **columns)
