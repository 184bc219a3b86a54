"""Tests that skewed keys are split across tasks, even without the library's session config.

The works are synthetic: one work receives a third of all citations, and one author name, one source
and one peer group each account for at least a third of all works.
"""

import re

import pytest
from pyspark.sql.functions import length, spark_partition_id

from shelfmark.models.author_matcher import match_names
from shelfmark.models.citation_forecast import predict_log_citations
from shelfmark.operators import graph, impact, networks
from shelfmark.operators.skew import DistributedRanker, salted_lookup_join
from shelfmark.session import clone_session
from tests.support import get_physical_plan, collect_sorted_rows, watching_writes

NUM_WORKS = 12_000
SCALED_DOWN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.files.maxPartitionBytes": "128k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
}

# Maps each test case to its operator and skewed join key.
SKEWED_JOINS = {
    "cocitation_pairs": (networks.cocitation_pairs, "cited"),
    "work_disruption": (networks.work_disruption, "b"),
    "identifier_clusters": (networks.identifier_clusters, "kind"),
    "field_normalized_citations": (impact.field_normalized_citations, "field_id"),
    "match_names": (lambda works: match_names(works, 2023), "name"),
    "predict_citations": (
        lambda works: predict_log_citations(works, length("work_id") > 2),
        "source_id",
    ),
}


@pytest.fixture(scope="module")
def hot_works(plain_spark, tmp_path_factory):
    skewed_key = "string(IF(id % 2 = 0, 0, id))"
    works_dir = f"{tmp_path_factory.mktemp('hot')}/works"
    author = f"named_struct('raw_author_name', 'n' || {skewed_key}, 'author', named_struct('id', {skewed_key}))"
    plain_spark.range(0, NUM_WORKS, numPartitions=8).selectExpr(
        "string(id) AS id",
        "IF(id < 100, 2020L, 2024L) AS publication_year",
        f"bigint({skewed_key}) AS cited_by_count",
        f"{skewed_key} AS doi",
        "to_json(CAST(array(0, id + 1, id + 2) AS array<string>)) AS referenced_works",
        "to_json(named_struct('field', named_struct('id', 'f'))) AS primary_topic",
        f"to_json(named_struct('source', named_struct('id', {skewed_key}))) AS primary_location",
        f"to_json(array({author})) AS authorships",
        *(
            f"'x' AS {name}"
            for name in "updated_date type language ids open_access topics".split()
        ),
    ).write.parquet(works_dir)
    return clone_session(plain_spark, SCALED_DOWN_CONF).read.parquet(works_dir)


def get_max_partition_rows(df):
    return max(count for _, count in df.groupBy(spark_partition_id()).count().collect())


@pytest.mark.parametrize("name", SKEWED_JOINS)
def test_skewed_key_triggers_skew_join(hot_works, name):
    (operator, join_key), plans = SKEWED_JOINS[name], []

    def execute_and_capture_plan(df):
        df._jdf.queryExecution().toRdd().count()
        plans.append(get_physical_plan(df))

    with watching_writes(execute_and_capture_plan):
        execute_and_capture_plan(operator(hot_works))
    assert re.search(rf"Join\(skew=true\) \[{join_key}#", "\n".join(plans))


def test_connected_components_and_nearest_sources_handle_hub_node(
    plain_spark, monkeypatch
):
    monkeypatch.setattr(graph, "_EDGES_PER_MERGE", 1000)
    nodes_df = (
        clone_session(plain_spark, SCALED_DOWN_CONF).range(NUM_WORKS).toDF("node")
    )
    edges_df = nodes_df.selectExpr("IF(node % 2 = 0, 0, node) AS src", "node AS dst")
    assert (
        get_max_partition_rows(
            graph.connected_components(nodes_df, edges_df).filter("size > 1")
        )
        < NUM_WORKS / 4
    )
    assert (
        graph.nearest_sources(nodes_df.filter("node = 0"), edges_df).count()
        == NUM_WORKS / 2
    )


def test_salted_join_and_ranking_balance_partitions_without_aqe(plain_spark):
    spark = clone_session(
        plain_spark, SCALED_DOWN_CONF | {"spark.sql.adaptive.enabled": "false"}
    )
    df = spark.range(NUM_WORKS).selectExpr(
        "id", "id % 2 * id AS key", "xxhash64(id) AS draw"
    )
    joined_df = salted_lookup_join(
        df, spark.range(2).selectExpr("id AS key", "1 AS found"), "key", "id"
    )
    assert collect_sorted_rows(joined_df.groupBy("found").count()) == [
        (1, NUM_WORKS / 2 + 1),
        (None, NUM_WORKS / 2 - 1),
    ]
    ranked_df = DistributedRanker(df, "key", "draw").rows
    sorted_rows = ranked_df.filter("key = 0").sort("draw").collect()
    assert [row.rank for row in sorted_rows] == list(range(NUM_WORKS // 2))
    assert (
        max(get_max_partition_rows(joined_df), get_max_partition_rows(ranked_df))
        < NUM_WORKS / 8
    )
