"""Helpers for building inputs and comparing results."""

import gzip
import json
from contextlib import contextmanager
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import DataFrameWriter


def create_text_df(spark, texts, name="text"):
    return spark.createDataFrame(pa.table({name: pa.array(texts, pa.string())}))


def evaluate_column_function(spark, function, texts):
    """Apply a column function to each string and return the results as Python values."""
    return (
        create_text_df(spark, texts)
        .select(function("text").alias("x"))
        .toArrow()["x"]
        .to_pylist()
    )


def write_gzip_lines(path, *lines):
    """Write lines to a gzip file. Strings are written verbatim and other values as JSON."""
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    texts = (line if isinstance(line, str) else json.dumps(line) for line in lines)
    Path(path).write_bytes(
        gzip.compress("".join(f"{text}\n" for text in texts).encode())
    )


def read_gzip_lines(path):
    return gzip.decompress(Path(path).read_bytes()).decode().split("\n")[:-1]


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def watching_writes(watch):
    """Call `watch` on each DataFrame written to Parquet, since those plans do most of the work."""
    original_write = DataFrameWriter.parquet

    def patched_write(writer, *args, **kwargs):
        watch(writer._df)
        original_write(writer, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", patched_write)
        yield


@contextmanager
def crashing_at(owner, method, calls_before):
    """Patch a method to raise after `calls_before` calls, and assert that the job fails."""
    original_method = getattr(owner, method)
    remaining_calls = iter(range(calls_before))

    def call_or_raise(*args, **kwargs):
        if next(remaining_calls, None) is None:
            raise InterruptedError("made-up crash")
        return original_method(*args, **kwargs)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="made-up crash"
    ):
        patch.setattr(owner, method, call_or_raise)
        yield


def collect_sorted_rows(df):
    return sort_rows(df.collect())


def sort_rows(rows):
    def sort_key(row):
        return [
            repr(round(value, 6) + 0.0 if isinstance(value, float) else value)
            for value in row
        ]

    return sorted(map(tuple, rows), key=sort_key)


def assert_same_rows(actual, expected):
    """Assert that rows match in any order, counting duplicates and allowing float tolerance."""
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert list(map(type, actual_row)) == list(map(type, expected_row)), (
            actual_row,
            expected_row,
        )
        if actual_row != expected_row:
            assert actual_row == tuple(
                pytest.approx(v) if isinstance(v, float) else v for v in expected_row
            )
    assert len(actual) == len(expected)


def get_parquet_mtimes(directory):
    """Return the modification time of each non-hidden Parquet file under a directory."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*.parquet")
        if not any(
            part.startswith(("_", ".")) for part in path.relative_to(directory).parts
        )
    }
