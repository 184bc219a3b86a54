"""SparkSession creation and configuration for the library's jobs."""

from collections.abc import Mapping, Sequence

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

# Required for correct results.
_REQUIRED_SETTINGS = {"spark.sql.variant.allowDuplicateKeys": "true"}

# These only affect query execution, so values set by the caller take precedence.
_PREFERRED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Compressed JSON is expensive to process per byte, so balance tasks by size, not file count.
    "spark.sql.files.openCostInBytes": "128k",
    # Arrow batches are held off-heap, with one copy in the executor and one in the Python worker.
    "spark.sql.execution.arrow.maxBytesPerBatch": "7m",
}

SETTINGS = {
    **_REQUIRED_SETTINGS,
    **_PREFERRED_SETTINGS,
    "spark.sql.session.timeZone": "UTC",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. `master` defaults to the value passed to spark-submit."""
    builder = SparkSession.builder.appName("shelfmark").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Clone `spark` and apply `settings`, leaving the caller's session unchanged."""
    cloned_session = SparkSession(
        spark.sparkContext, spark._jsparkSession.cloneSession()
    )
    for key, value in settings.items():
        cloned_session.conf.set(key, value)
    return cloned_session


def get_tuned_session(spark: SparkSession) -> SparkSession:
    """Return `spark` if it has the library's settings, otherwise a clone with them applied."""
    missing = {
        key: value
        for key, value in _REQUIRED_SETTINGS.items()
        if spark.conf.get(key) != value
    }
    missing |= {
        key: value
        for key, value in _PREFERRED_SETTINGS.items()
        if not spark.conf.get(key, None)
    }
    return clone_session(spark, missing) if missing else spark


def with_tuned_session(df: DataFrame) -> DataFrame:
    """Return `df` bound to the tuned version of its session (see `get_tuned_session`)."""
    spark = get_tuned_session(df.sparkSession)
    return (
        df
        if spark is df.sparkSession
        else _dataframe_from_plan(spark, df._jdf.logicalPlan())
    )


def limit_per_task(df: DataFrame, max_rows: int) -> DataFrame:
    """Limit each partition to `max_rows` rows: a LocalLimit without the GlobalLimit."""
    return _dataframe_from_plan(
        df.sparkSession, df.limit(max_rows)._jdf.logicalPlan().child()
    )


def get_session_for_columns(
    spark: SparkSession, columns: Sequence[str]
) -> SparkSession:
    """Return a case-sensitive clone if any column names differ only in case, otherwise `spark`.

    Spark is case-insensitive by default, so such names would collide.
    """
    if len({name.lower() for name in columns}) < len(columns):
        return clone_session(spark, {"spark.sql.caseSensitive": "true"})
    return spark


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _dataframe_from_plan(spark: SparkSession, plan: JavaObject) -> DataFrame:
    dataset_class = getattr(spark._jvm, "org.apache.spark.sql.classic.Dataset")
    return DataFrame(dataset_class.ofRows(spark._jsparkSession, plan), spark)
