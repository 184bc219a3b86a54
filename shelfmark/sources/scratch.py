"""Intermediate tables in the cluster's shared checkpoint folder."""

import tempfile

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from shelfmark.sources.files import FileSystemClient, FreshFolder


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may leave it unset."""
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if folder:
        return folder
    if not context.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="shelfmark-"))
    return context.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, label: str) -> FreshFolder:
    return FileSystemClient(spark).fresh_folder(get_scratch_root(spark), label)


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return an unused path in the shared checkpoint folder."""
    return create_scratch_folder(spark, label).path


class Checkpoint:
    """A DataFrame saved to the shared checkpoint folder, with metrics observed during the write.

    Reading it back truncates the lineage and protects against executor loss. It also gives Spark
    accurate size statistics for choosing join strategies.
    """

    def __init__(self, rows: DataFrame, label: str, **metrics: Column):
        self._label, self._measures = label, metrics
        self._folder = create_scratch_folder(rows.sparkSession, label)
        observation = Observation()
        aggs = [metric.alias(name) for name, metric in metrics.items()]
        (rows.observe(observation, *aggs) if aggs else rows).write.parquet(
            self._folder.path
        )
        self.measured = observation.get if aggs else {}
        self.rows = rows.sparkSession.read.schema(rows.schema).parquet(
            self._folder.path
        )

    def replaced_by(self, rows: DataFrame) -> "Checkpoint":
        """Checkpoint the next iteration with the same metrics, then delete this checkpoint."""
        next_checkpoint = Checkpoint(rows, self._label, **self._measures)
        self.discard()
        return next_checkpoint

    def discard(self) -> None:
        self._folder.discard()


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Materialize a DataFrame for reuse or for a join on a potentially skewed key.

    Adaptive query execution can split a skewed key only if both sides of the join are freshly
    shuffled. A side that comes directly from an aggregate or window on that key is not shuffled
    again, whereas a materialized one is.
    """
    return Checkpoint(rows, label).rows
