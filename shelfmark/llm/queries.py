"""Queries that run each operator on a full table in a data directory and select audit columns.

documents   doc_id, text, lang, source
benchmark   item_id, text: evaluation items that must not be trained on
pages       page_id, url, html
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lower,
    lpad,
    octet_length,
    sha1,
    sha2,
    size,
    substring_index,
    transform,
    when,
    xxhash64,
)

from shelfmark.llm.decontamination import measure_contamination
from shelfmark.llm.exact_dedup import find_duplicate_groups, normalised_text
from shelfmark.llm.language_id import LanguageIdentifier
from shelfmark.llm.licenses import scan_licenses
from shelfmark.llm.mixing import SourceMix, assign_cyclic_weights, word_count
from shelfmark.llm.pii import BASE_RECOGNIZERS, scan_pii
from shelfmark.llm.pseudo_likelihood import MaskedModel
from shelfmark.llm.rows import text_column
from shelfmark.llm.sharding import assign_shards
from shelfmark.llm.simhash import find_near_duplicate_groups
from shelfmark.llm.warc_reader import header_field, read_archives
from shelfmark.llm.warc_writer import extract_page_id, write_archives
from shelfmark.sources.catalogue import Catalogue
from shelfmark.sources.scratch import materialize, scratch_path

SHARDS = 16

# DuckDB reference query for `exact_duplicates`, used to validate the Spark implementation.
EXACT_DUPLICATES_SQL = """
SELECT doc_id,
       max(doc_id) OVER equal_texts AS keep_id,
       count(*) OVER equal_texts AS group_size,
       doc_id IS NOT DISTINCT FROM max(doc_id) OVER equal_texts AS kept,
       sha256(normalised) AS text_sha256
FROM (
    SELECT doc_id,
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
               AS normalised
    FROM documents)
WINDOW equal_texts AS (PARTITION BY normalised)
"""


def ring_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard, slot and checksum. Shard row counts differ by at most one."""
    digests = _read_documents(spark, data_dir).select(
        "doc_id",
        (octet_length(text_column()).cast("long") + 1).alias("size"),
        crc32(text_column()).alias("text_crc32"),
        xxhash64(text_column()).alias("text_hash"),
    )
    return assign_shards(
        materialize(digests, "digests"), SHARDS, key="text_hash"
    ).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def pseudo_likelihood_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's pseudo-likelihood under a model trained on the whole corpus."""
    docs = _read_documents(spark, data_dir)
    return MaskedModel.fit(docs).score(docs)


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and the SHA-256 of its normalised text."""
    return find_duplicate_groups(
        _read_documents(spark, data_dir), text_sha256=sha2(normalised_text(), 256)
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark overlap, with a count and digest of the matched items."""
    benchmark = Catalogue(spark, data_dir, spread=False).table("benchmark")
    return measure_contamination(
        _read_documents(spark, data_dir), benchmark
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups = find_near_duplicate_groups(_read_documents(spark, data_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read them back and summarise each page's record."""
    archive_path = scratch_path(spark, "warc")
    write_archives(Catalogue(spark, data_dir).table("pages"), archive_path)
    is_revisit = col("record_type") == "revisit"
    declared_bytes = header_field("http_header", "Content-Length").cast("long")
    declared_digest = substring_index(
        header_field("header", "WARC-Payload-Digest"), ":", -1
    )
    return read_archives(spark, archive_path).select(
        extract_page_id("record_id").alias("page_id"),
        when(is_revisit, declared_bytes)
        .otherwise(length("payload"))
        .alias("payload_bytes"),
        when(is_revisit, declared_digest)
        .otherwise(sha1("payload"))
        .alias("payload_digest"),
        "record_type",
        extract_page_id(header_field("header", "WARC-Refers-To")).alias("refers_to"),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all PII spans in each document, plus counts and a digest for the base PII types."""
    base_kinds = [recognizer.kind for recognizer in BASE_RECOGNIZERS]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("pii_spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    return scan_pii(_read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans("pii_spans").alias("spans"),
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the `held_out` third from training."""
    fold = crc32(col("doc_id").cast("string")) % 3
    docs = _read_documents(spark, data_dir).withColumn("held_out", fold.eqNullSafe(1))
    predictions = LanguageIdentifier.fit(docs.filter("NOT held_out")).identify(docs)
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "rejected")


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses detected in each document and the matching sentences."""
    return scan_licenses(_read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        "array_join(licenses, ',') AS licenses",
        "license_category",
        "array_join(license_sentences, ',') AS license_sentences",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sampled word counts per document, weighting sources 1, 2, 3, 1, ... in name order."""
    docs = _read_documents(spark, data_dir)
    sizes = materialize(
        docs.select("doc_id", "source", word_count().alias("size")), "sizes"
    )
    plan = SourceMix(sizes, assign_cyclic_weights(sizes), size=col("size")).plan()
    return plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return Catalogue(spark, data_dir).table("documents")
