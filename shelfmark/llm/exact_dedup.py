"""Exact deduplication by deterministic block naming (Karp, Miller and Rosenberg, 1972).

Texts are split into fixed-size blocks. The blocks are sorted, and each run of equal blocks gets an
integer id (the `name` column). Adjacent ids are then paired and the pairs get ids in the same way,
until each text has a single id. Ids come from comparing full values, so different texts can never
collide. The text is shuffled once; every later level is half the size of the previous one.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit, xxhash64

from shelfmark.llm.rows import (
    KEY_DDL,
    document_key,
    map_texts,
    filter_and_deduplicate,
    text_column,
    make_text_udf,
)
from shelfmark.llm.text import binary_array, lowercase_and_concat, concat_ranges
from shelfmark.operators.skew import salted_lookup_join
from shelfmark.sources.frames import broadcast_if_small
from shelfmark.sources.scratch import Checkpoint, materialize

BLOCK_BYTES = 1024

# An id packs the level, the range partition id and the run number within that partition.
_LEVEL_SHIFT = 58
_PARTITION_SHIFT = 34


def normalised_text() -> Column:
    """Return the text used for comparison: only ASCII letters lowercased, and null as empty."""
    return make_text_udf(lambda texts: pc.ascii_lower(texts), "string")(text_column())


def find_duplicate_groups(
    docs: DataFrame, block_bytes: int = BLOCK_BYTES, **extra: Column
) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept` and any `extra` columns per row of `docs`.

    Rows are grouped by `normalised_text`, and the largest id in each group is kept. A null id is
    kept only if the group has no other. Duplicate rows count towards the size and share a result.
    """
    keyed_docs = docs.select(
        document_key().alias("key"), *(c.alias(name) for name, c in extra.items())
    )
    return keyed_docs.join(_group_by_text(docs, block_bytes), "key").select(
        "key.doc_id", "keep_id", "group_size", "kept", *extra
    )


def drop_exact_duplicates(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Keep exactly one row per `find_duplicate_groups` group, preserving all input columns."""
    return filter_and_deduplicate(
        docs, _group_by_text(docs, block_bytes).filter("kept")
    )


def _group_by_text(docs: DataFrame, block_bytes: int) -> DataFrame:
    text_ids = materialize(_assign_text_ids(docs, block_bytes), "text-names")
    groups = text_ids.groupBy("name").agg(
        F.max("key.doc_id").alias("keep_id"), F.sum("repeats").alias("group_size")
    )
    joined = salted_lookup_join(text_ids, groups, "name", spread_by="key")
    return joined.selectExpr(
        "key", "keep_id", "group_size", "key.doc_id <=> keep_id AS kept"
    )


def _assign_text_ids(docs: DataFrame, block_bytes: int) -> DataFrame:
    """Return the id of the full text (`name`) and the row count (`repeats`) for each `key`."""
    schema = f"{KEY_DDL}, place bigint, length bigint, value binary"
    blocks = map_texts(docs, partial(_split_into_blocks, block_bytes), schema)
    units = blocks.withColumn("repeats", lit(1).cast("long"))
    level_results = []
    for level in count():
        unit_ids, max_length = _assign_unit_ids(units, level)
        level_results.append(
            unit_ids.filter("length = 1").select("key", "name", "repeats")
        )
        if max_length <= 1:
            break
        units = _pair_adjacent_units(unit_ids.filter("length > 1"))
    text_ids = reduce(DataFrame.union, level_results)
    return text_ids.groupBy("key", "name").agg(F.sum("repeats").alias("repeats"))


def _split_into_blocks(size: int, keys: pa.StructArray, texts: pa.Array) -> dict:
    """Split texts into blocks, each with its index (`place`) and its text's block count (`length`).

    An empty text produces one block.
    """
    data, offsets = lowercase_and_concat(texts)
    block_counts = np.maximum(-(np.diff(offsets) // -size), 1)
    text_idx = np.repeat(np.arange(len(texts)), block_counts)
    block_idx = concat_ranges(0, block_counts)
    values = binary_array(
        data, np.append(offsets[text_idx] + block_idx * size, len(data))
    )
    return {
        "key": keys.take(text_idx),
        "place": block_idx,
        "length": block_counts[text_idx],
        "value": values,
    }


def _pair_adjacent_units(named: DataFrame) -> DataFrame:
    """Pair adjacent ids into the next level's units. An unpaired last id forms its own unit."""
    left_sql, right_sql = (
        f"max(IF(place % 2 = {parity}, name, NULL))" for parity in (0, 1)
    )
    return (
        named.groupBy("key", expr("place DIV 2 AS pair"))
        .agg(
            expr("(max(length) + 1) DIV 2 AS length"),
            expr(f"binary(concat_ws(' ', {left_sql}, {right_sql})) AS value"),
            expr("sum(IF(place % 2 = 0, repeats, 0)) AS repeats"),
        )
        .withColumnRenamed("pair", "place")
    )


def _assign_unit_ids(units: DataFrame, level: int) -> tuple[DataFrame, int]:
    """Return the units with `value` replaced by an id (`name`), and the maximum units per text.

    To avoid skew, the range partitioning key includes the document id and position, which spreads
    a hot value over many tasks. Each task assigns it an id, and the ids at partition boundaries
    are then reconciled.
    """
    sorted_units = (
        units.withColumn("lead", _lead("value"))
        .repartitionByRange("lead", "key.doc_id", "place")
        .sortWithinPartitions("lead", "value")
    )
    schema = f"{KEY_DDL}, place bigint, length bigint, repeats bigint, name bigint, end_value binary"
    with_run_ids = sorted_units.mapInArrow(partial(_assign_run_ids, level), schema)
    runs = Checkpoint(with_run_ids, "block-names", longest=F.max("length"))

    canonical_id = F.min("name").over(Window.partitionBy("end_value")).alias("first")
    id_mapping = runs.rows.filter("end_value IS NOT NULL").select("name", canonical_id)
    aliases = Checkpoint(
        id_mapping.filter("name <> first"), "aliases", count=F.count("*")
    )
    unit_ids = (
        runs.rows.join(
            broadcast_if_small(aliases.rows, aliases.measured["count"]), "name", "left"
        )
        .withColumn("name", coalesce("first", "name"))
        .drop("first", "end_value")
    )
    return unit_ids, runs.measured["longest"] or 0


def _lead(value: str) -> Column:
    """Return a hash as leading sort key, to keep range bounds small. It never decides equality."""
    return xxhash64(value)


def _assign_run_ids(
    level: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Assign an id to each run of equal values. Set `end_value` on runs that may span tasks."""
    last_id = (
        level << _LEVEL_SHIFT | TaskContext.get().partitionId() << _PARTITION_SHIFT
    )
    last_value = None
    for batch in filter(len, batches):
        values = batch["value"]
        hashes = batch["lead"].to_numpy()
        value_changed = pc.not_equal(values[1:], values[:-1]).to_numpy(
            zero_copy_only=False
        )
        is_run_start = np.append(values[0].as_py() != last_value, value_changed)
        run_ids = last_id + np.cumsum(is_run_start)
        last_id = run_ids[-1]
        last_value = values[-1].as_py()
        is_boundary = is_run_start & ((hashes == hashes[0]) | (hashes == hashes[-1]))
        yield (
            batch.select(["key", "place", "length", "repeats"])
            .append_column("name", pa.array(run_ids))
            .append_column(
                "end_value",
                values.take(pa.array(np.arange(len(batch)), mask=~is_boundary)),
            )
        )
