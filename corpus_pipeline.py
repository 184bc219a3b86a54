"""Pipeline that turns raw documents into training shards.

Each stage takes (spark, docs, sf_dir), where `docs` is the previous stage's output and `sf_dir` is
the table directory. All stages but the last preserve the input columns. The first stage drops rows
with null text; all stages accept other nulls, duplicate rows, extra columns and empty tables.
"""

from pyspark.sql import DataFrame, SparkSession

from shelfmark.llm.decontamination import drop_contaminated
from shelfmark.llm.language_id import LanguageIdentifier
from shelfmark.llm.mixing import SourceMix, assign_cyclic_weights
from shelfmark.llm.queries import SHARDS
from shelfmark.llm.sharding import assign_shards
from shelfmark.llm.simhash import drop_near_duplicates
from shelfmark.sources.catalogue import Catalogue
from shelfmark.sources.scratch import Checkpoint


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language identifier on the document labels and drop the documents it rejects."""
    return LanguageIdentifier.fit(docs).drop_rejected(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each group of near duplicates."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop every document that shares a word n-gram with a benchmark item."""
    return drop_contaminated(
        docs, Catalogue(spark, sf_dir, spread=False).table("benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target weight. Copies share the same id."""
    return SourceMix(docs, assign_cyclic_weights(docs)).documents()


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add `shard` and `slot` columns. At this stage, rows with identical text share an id."""
    return assign_shards(docs, SHARDS, key="doc_id")


STAGES = [
    ("language_id", identify_languages),
    ("simhash_near_dedup", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`. Each checkpoint releases the previous one."""
    docs = Catalogue(spark, sf_dir).table("documents")
    checkpoint = None
    for _, stage in STAGES:
        stage_df = stage(docs.sparkSession, docs, sf_dir)
        checkpoint = (
            checkpoint.replaced_by(stage_df)
            if checkpoint
            else Checkpoint(stage_df, "corpus")
        )
        docs = checkpoint.rows
    return docs
