"""Fixtures providing a realistic corpus plus edge cases, as a list and as a data directory."""

import shutil

import pyarrow.parquet as pq
import pytest

from tests.llm.samples import EDGE_CASE_DOCUMENTS, Document, create_documents_df


@pytest.fixture(scope="session")
def realistic(sample_data):
    table = pq.read_table(
        sample_data / "sf0.01/documents.parquet", columns=list(Document._fields)
    )
    return [Document(**row) for row in table.to_pylist()]


@pytest.fixture(scope="session")
def corpus(realistic):
    return realistic + EDGE_CASE_DOCUMENTS


@pytest.fixture(scope="session")
def benchmark_items(sample_data):
    rows = pq.read_table(sample_data / "sf0.01/benchmark.parquet").to_pylist()
    return [(row["item_id"], row["text"]) for row in rows]


@pytest.fixture(scope="session")
def data_dir(spark, corpus, sample_data, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    create_documents_df(spark, corpus).write.parquet(f"{corpus_dir}/documents.parquet")
    for file_name in ("benchmark.parquet", "pages.parquet"):
        shutil.copy(sample_data / "sf0.01" / file_name, corpus_dir)
    return str(corpus_dir)
