"""End-to-end tests from raw documents to shards. Each stage reads the previous stage's output."""

import shutil
from collections import Counter

import pytest

import corpus_pipeline
from tests.llm import plain
from tests.llm.samples import as_multiset, collect_documents, create_documents_df


@pytest.fixture(scope="module")
def results(spark, data_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("stages")
    stage_outputs = {}
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs_df, data_dir).write.parquet(f"{output_dir}/{name}")
        docs_df = stage_outputs[name] = spark.read.parquet(f"{output_dir}/{name}")
    return stage_outputs


def test_language_filter_drops_only_unidentified_texts(results, realistic):
    accepted_docs = collect_documents(results["language_id"])
    assert all(any(map(str.isalpha, document.text)) for document in accepted_docs)
    assert len(set(realistic) - set(accepted_docs)) <= len(realistic) / 200


def test_near_dedup_keeps_lowest_id_per_component(results):
    components = plain.simhash_components(collect_documents(results["language_id"]))
    representatives = {
        (doc_id, simhash)
        for doc_id, simhash, component in components
        if doc_id == component
    }
    deduplicated = collect_documents(results["simhash_near_dedup"])
    assert Counter(d.doc_id for d in deduplicated) == Counter(
        doc_id for doc_id, _ in representatives
    )


def test_decontamination_drops_only_contaminated_documents(results, benchmark_items):
    input_docs = collect_documents(results["simhash_near_dedup"])
    clean_docs = [
        d
        for d, row in zip(input_docs, plain.contamination(input_docs, benchmark_items))
        if not row[2]
    ]
    assert len(clean_docs) < len(input_docs)
    assert as_multiset(collect_documents(results["decontamination"])) == as_multiset(
        clean_docs
    )


def test_mixing_resamples_and_sharding_preserves_all_rows(results):
    mix_counts = Counter(collect_documents(results["mixing"]))
    assert mix_counts.keys() < set(collect_documents(results["decontamination"]))
    assert max(mix_counts.values()) == 3
    sharded_rows = results["sharding"].collect()
    assert as_multiset(row[:4] for row in sharded_rows) == mix_counts
    assert len({(row.shard, row.slot) for row in sharded_rows}) == len(sharded_rows)
    assert {row.shard for row in sharded_rows} == set(range(16))


def test_empty_input(spark, data_dir, tmp_path):
    create_documents_df(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    shutil.copy(f"{data_dir}/benchmark.parquet", tmp_path)
    shards_df = corpus_pipeline.run(spark, str(tmp_path))
    assert shards_df.columns[-2:] == ["shard", "slot"]
    assert shards_df.collect() == []
