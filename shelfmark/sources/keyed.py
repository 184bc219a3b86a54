"""Merge-on-read Parquet tables that support updates by key.

    <root>/_versions/   one metadata file per commit: the schema, key and active segments
    <root>/_segments/   a base segment of full rows, plus a delta for each later commit

A commit writes only its own rows and never modifies existing files. It becomes visible atomically
when its version file appears. Reads merge the deltas with the base, and segments are compacted
periodically. Concurrent writers are not supported.
"""

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, max_by, struct
from pyspark.sql.types import StructType

from shelfmark.sources.files import FileSystemClient, escape_glob, name_of
from shelfmark.sources.partitioned import MAX_ROWS_PER_FILE

# Deltas are compacted into one at this count, and into the base above this fraction of its size.
_MAX_DELTAS = 16
_MAX_DELTA_SHARE = 0.5


class KeyedTable:
    """A versioned table with a non-null `key` column. Each read sees the latest version."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._files = FileSystemClient(spark)
        version = self._latest()
        self.key: str = version["key"]
        self.schema = StructType.fromJson(version["schema"])

    @staticmethod
    def exists(spark: SparkSession, root: str) -> bool:
        return bool(FileSystemClient(spark).listing(f"{root}/_versions").files)

    @classmethod
    def open_or_create(
        cls,
        df: DataFrame,
        root: str,
        key: str,
        ordering_columns: Sequence[str] = (),
        summed: Sequence[str] = (),
    ) -> "KeyedTable":
        """Open a table, or create it from `df`. A streaming `df` supplies only the schema.

        With `ordering_columns`, update the table through `add`: each key keeps the row that ranks
        highest on those columns, with the `summed` columns totalled over all rows ever added.
        """
        spark = df.sparkSession
        fs = FileSystemClient(df.sparkSession)
        if not cls.exists(spark, root):
            fs.require_vacant(root)
            merge_config = {"key": key, "newest_by": ordering_columns, "summed": summed}
            base = [] if df.isStreaming else [_write_segment(df, root)]
            state = {"number": 0, "base": base, "deltas": [], "batches": {}}
            _write_version(
                fs, root, {"schema": df.schema.jsonValue(), **merge_config, **state}
            )
        return cls(spark, root)

    def read(self) -> DataFrame:
        version = self._latest()
        base = self._scan(version["base"], self.schema)
        if not version["deltas"]:
            return base
        changes = self._changes(version)
        keys = changes.select(self.key)
        upserts = changes.filter("NOT _is_marker").select(*self.schema.names)
        if version["newest_by"]:
            upserts = self._combined(
                base.join(keys, self.key, "left_semi").unionByName(upserts)
            )
        return (
            base.join(keys, self.key, "left_anti")
            .unionByName(upserts)
            .select(self.schema.names)
        )

    def replace(self, keys_df: DataFrame, df: DataFrame) -> None:
        """Delete all rows matching `keys_df` and insert `df`, whose keys must be in `keys_df`."""
        tombstones = keys_df.select(self.key, lit(True).alias("_is_marker"))
        self._commit(
            self._unmarked(df).unionByName(tombstones, allowMissingColumns=True), {}
        )

    def upsert(self, df: DataFrame) -> None:
        """Insert the rows of `df`, replacing all existing rows with the same keys."""
        self._commit(self._unmarked(df), {})

    def add(self, df: DataFrame, stream_id: str, batch_id: int) -> None:
        """Merge in a micro-batch without reading existing rows. Replaying a batch is a no-op."""
        if batch_id > self._latest()["batches"].get(stream_id, -1):
            self._commit(self._unmarked(self._combined(df)), {stream_id: batch_id})

    def compact(self) -> None:
        """Compact the base and all deltas into a new base segment."""
        self._advance(base=[_write_segment(self.read(), self.root)], deltas=[])

    def unused_segments(self) -> list[str]:
        """List segment folders that can be deleted once readers of older versions have finished."""
        version = self._latest()
        active_names = {
            segment["name"] for segment in version["base"] + version["deltas"]
        }
        segment_folders = self._files.listing(f"{self.root}/_segments").folders
        return [
            folder for folder in segment_folders if name_of(folder) not in active_names
        ]

    def _commit(self, changes: DataFrame, batch_ids: dict[str, int]) -> None:
        version = self._latest()
        base_bytes, delta_bytes = (
            sum(s["bytes"] for s in version[p]) for p in ("base", "deltas")
        )
        if delta_bytes > _MAX_DELTA_SHARE * base_bytes:
            self.compact()
        elif len(version["deltas"]) >= _MAX_DELTAS:
            self._advance(deltas=[_write_segment(self._changes(version), self.root)])

        version = self._latest()
        if version["base"]:
            delta_df = changes.withColumn("_number", lit(version["number"]))
            segments = {
                "deltas": [*version["deltas"], _write_segment(delta_df, self.root)]
            }
        else:
            base_df = changes.filter("NOT _is_marker").drop("_is_marker")
            segments = {"base": [_write_segment(base_df, self.root)]}
        self._advance(batches=version["batches"] | batch_ids, **segments)

    def _changes(self, version: dict) -> DataFrame:
        """Return delta rows not yet superseded. A tombstone marks a key that may have no rows."""
        schema = StructType(list(self.schema)).add("_is_marker", "boolean")
        changes = self._scan(version["deltas"], schema.add("_number", "integer"))
        if version["newest_by"] or len(version["deltas"]) == 1:
            return changes
        latest_versions = changes.groupBy(self.key).agg(
            F.max("_number").alias("_number")
        )
        return changes.join(latest_versions, [self.key, "_number"], "left_semi")

    def _combined(self, df: DataFrame) -> DataFrame:
        version = self._latest()
        value_cols = [
            name
            for name in self.schema.names
            if name not in (self.key, *version["summed"])
        ]
        latest = max_by(struct(*value_cols), struct(*version["newest_by"])).alias(
            "_newest"
        )
        totals = (F.sum(name).alias(name) for name in version["summed"])
        return (
            df.groupBy(self.key)
            .agg(latest, *totals)
            .select("*", "_newest.*")
            .drop("_newest")
        )

    def _unmarked(self, df: DataFrame) -> DataFrame:
        return df.select(*self.schema.names, lit(False).alias("_is_marker"))

    def _scan(self, segments: list[dict], schema: StructType) -> DataFrame:
        folders = (
            escape_glob(f"{self.root}/_segments/{segment['name']}")
            for segment in segments
        )
        return self.spark.read.schema(schema).parquet(*folders)

    def _latest(self) -> dict:
        versions = self._files.listing(f"{self.root}/_versions").files
        if not versions:
            raise FileNotFoundError(f"No keyed table has been written to {self.root}")
        return json.loads(self._files.read_text(versions[-1].path))

    def _advance(self, **updates: object) -> None:
        version = self._latest() | updates
        _write_version(
            self._files, self.root, version | {"number": version["number"] + 1}
        )


def _write_segment(df: DataFrame, root: str) -> dict:
    fs = FileSystemClient(df.sparkSession)
    folder = fs.fresh_folder(f"{root}/_segments", "rows").path
    df.write.option("maxRecordsPerFile", MAX_ROWS_PER_FILE).parquet(folder)
    return {"name": name_of(folder), "bytes": fs.size(folder)}


def _write_version(fs: FileSystemClient, root: str, version: dict) -> None:
    fs.write_text(
        f"{root}/_versions/{version['number']:010d}.json", json.dumps(version)
    )
