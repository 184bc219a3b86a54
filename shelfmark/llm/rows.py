"""Helpers for passing documents with arbitrary IDs and extra columns through an operator."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, struct, xxhash64

from shelfmark.llm.text import CHUNK_BYTES, iter_chunks
from shelfmark.session import with_tuned_session

_KEY_TYPE = "struct<doc_id: bigint, text_hash: bigint>"
KEY_DDL = f"key {_KEY_TYPE}"


def document_key() -> Column:
    """Return a non-null join key that distinguishes different texts with the same ID.

    Its type exactly matches a stored key. Otherwise a join would add a cast, and the next operation
    on the same key would trigger another shuffle.
    """
    return struct("doc_id", xxhash64("text")).cast(_KEY_TYPE)


def map_texts(
    docs: DataFrame,
    func: Callable[[pa.StructArray, pa.Array], dict],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply `func` to the keys and texts of each size-bounded chunk and return its output columns."""

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_chunks(batch["text"], chunk_bytes):
                yield pa.record_batch(func(batch["key"][chunk], batch["text"][chunk]))

    keyed = with_tuned_session(docs).select(document_key().alias("key"), text_column())
    return keyed.mapInArrow(map_partition, schema)


def text_column() -> Column:
    return coalesce(col("text").cast("string"), lit("")).alias("text")


def make_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies `func` to size-bounded chunks of texts."""

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(texts[chunk]) for chunk in iter_chunks(texts)])

    return arrow_udf(apply_in_chunks, return_type)


def pack_rows(docs: DataFrame, **columns: Column) -> DataFrame:
    """Nest the input columns in a `row` struct to avoid name collisions with the added `columns`."""
    aliased = (column.alias(name) for name, column in columns.items())
    return docs.select(struct("*").alias("row"), *aliased)


def unpack_rows(rows: DataFrame, *result_cols: str) -> DataFrame:
    """Restore the input columns and append `result_cols`, replacing any with the same name."""
    input_cols = (
        name
        for name in rows.schema["row"].dataType.names
        if name.lower() not in result_cols
    )
    return rows.select(
        *(col("row")[name].alias(name) for name in input_cols), *result_cols
    )


def filter_and_deduplicate(docs: DataFrame, selected_keys: DataFrame) -> DataFrame:
    """Return the documents whose `key` is in `selected_keys`, deduplicated by key."""
    rows = pack_rows(docs, key=document_key()).join(
        selected_keys.select("key"), "key", "left_semi"
    )
    return unpack_rows(rows.dropDuplicates(["key"]))
