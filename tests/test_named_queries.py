"""Compare each named query that has an exact result with its brute-force and SQL versions."""

import re
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from functools import cache
from pathlib import Path

import duckdb
import pytest

from shelfmark.plans.registry import get_query_registry, discover_queries
from shelfmark.plans.sql import duckdb_sql, list_sql_queries
from tests.plain import (
    derived,
    indicators,
    networks,
    quality,
    schema,
    storage,
    streams,
    studies,
    updates,
)
from tests.support import assert_same_rows, get_physical_plan, watching_writes

REFERENCE_QUERIES = discover_queries(
    derived, schema, quality, storage, updates, streams, indicators, networks, studies
)
QUERIES_WITH_LOCAL_EDGE_MERGE = ("coauthor_components", "identifier_clusters")


@pytest.fixture(scope="session")
def answer(plain_spark, request):
    """Yield a lookup for a query's DataFrame, rows and plans. Queries run concurrently for speed."""
    cases = (item for item in request.session.items if item.module.__name__ == __name__)
    names = dict.fromkeys(case.callspec.params["name"] for case in cases)
    sc = plain_spark.sparkContext
    plans = defaultdict(list)

    def run_query(name, data_dir):
        sc.setLocalProperty("query.name", name)
        df = get_query_registry()[name](plain_spark, data_dir)
        return df, df.collect(), [*plans[name], get_physical_plan(df)]

    def record_plan(df):
        plans[sc.getLocalProperty("query.name")].append(get_physical_plan(df))

    @cache
    def run_all_queries(data_dir):
        with watching_writes(record_plan), ThreadPoolExecutor(4) as pool:
            return {name: pool.submit(run_query, name, data_dir) for name in names}

    yield lambda name, data_dir: run_all_queries(data_dir)[name].result()
    assert None not in plans


@pytest.mark.parametrize("name", REFERENCE_QUERIES)
def test_query_matches_brute_force(answer, tables, name):
    _, rows, plans = answer(name, tables.data_dir)
    assert rows
    assert_same_rows(rows, REFERENCE_QUERIES[name](tables))
    for plan in plans:
        assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython", plan)
        assert "MapInArrow" not in plan or name in QUERIES_WITH_LOCAL_EDGE_MERGE


@pytest.mark.parametrize("name", list_sql_queries())
def test_query_matches_duckdb_sql(answer, sample_data, name):
    data_dir = str(sample_data / "sf0.01")
    df, rows, _ = answer(name, data_dir)
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(table_path)).create_view(table_path.stem)
        expected = connection.sql(duckdb_sql(name))
        assert df.columns == expected.columns
        assert_same_rows(rows, expected.fetchall())
