"""Split raw lines into valid records and bad lines without parsing the whole input twice.

Records are written from their source to Parquet in a single pass with no shuffle. The same pass
counts blank lines and collects a short hash of each bad line. Files are reread only if they contain
bad lines, and only lines with a matching hash are parsed again.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    expr,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from shelfmark.contracts import Contract
from shelfmark.functions.templates import string_literal
from shelfmark.operators.records import BLANK, is_bad, is_good, parse_lines
from shelfmark.sources.snapshot import read_numbered_lines

# Caps the number of hashes collected, regardless of how many lines are bad.
_HASH_BUCKETS = 1 << 16


class LineScan:
    """Split raw lines into valid records (`good`), blank lines and bad lines.

    Results for blank and bad lines are available only after `good` has been written. Input lines
    need either a `line_no` or, if read directly from raw files, a `file_path` to recover it from.
    Blank lines are counted for each of `dates`, where None means all lines.
    """

    def __init__(
        self, lines_df: DataFrame, contract: Contract, dates: Sequence[str | None] = ()
    ):
        self._lines = lines_df
        self._contract = contract
        self._dates = dates
        self._seen = Observation()
        metrics = [collect_set("bad_hash").alias("hashes")]
        if dates:
            metrics.append(
                expr(f"array({', '.join(map(_blank_count_sql, dates))}) AS blanks")
            )
        if "line_no" not in lines_df.columns:
            metrics.append(collect_set(when(is_bad(), col("file_path"))).alias("files"))
        parsed_df = parse_lines(lines_df, contract).withColumn(
            "bad_hash", when(is_bad(), _line_hash())
        )
        # Spark does not prune columns below an observation, so drop the raw text explicitly.
        self.good = (
            parsed_df.drop("line").observe(self._seen, *metrics).filter(is_good())
        )

    @property
    def blank_lines(self) -> dict[str | None, int]:
        return dict(zip(self._dates, self._seen.get.get("blanks", ())))

    @property
    def has_bad_lines(self) -> bool:
        return bool(self._seen.get["hashes"])

    def bad_lines(self) -> DataFrame:
        """Return the bad lines, each with its `line_no` and `verdict`."""
        metrics, lines_df = self._seen.get, self._lines
        if "files" in metrics:
            folder_date = col("folder_date").cast(
                lines_df.schema["folder_date"].dataType
            )
            lines_df = read_numbered_lines(lines_df.sparkSession, metrics["files"])
            lines_df = lines_df.withColumn("folder_date", folder_date)
        hashes_sql = ", ".join(map(str, metrics["hashes"])) or "NULL"
        candidates_df = lines_df.withColumn("hash", _line_hash()).filter(
            f"hash IN ({hashes_sql})"
        )
        return parse_lines(candidates_df, self._contract, fields=[]).filter(is_bad())


def summarise_bad_lines(bad_lines_df: DataFrame) -> dict[str | None, dict]:
    """Return the number of bad lines and the location of the first one for each folder date."""
    location = expr("struct(file_name AS bad_file_name, line_no AS bad_line_no)")
    by_date_df = bad_lines_df.groupBy("folder_date").agg(
        count("*").alias("bad_lines"), F.min(location).alias("first_bad")
    )
    summary_df = by_date_df.select("folder_date", struct("bad_lines", "first_bad.*"))
    return {date: summary.asDict() for date, summary in summary_df.collect()}


def _line_hash() -> Column:
    return pmod(xxhash64("line"), lit(_HASH_BUCKETS))


def _blank_count_sql(date: str | None) -> str:
    date_predicate = "true" if date is None else f"folder_date = {string_literal(date)}"
    return f"count(IF(verdict = '{BLANK}' AND {date_predicate}, 1, NULL))"
