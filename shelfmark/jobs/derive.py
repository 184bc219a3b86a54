"""Build the flat analysis tables from a base table of works."""

import logging
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count, expr

from shelfmark.concurrency import run_concurrently
from shelfmark.contracts import Contract
from shelfmark.jobs.ingest import load_partitioned
from shelfmark.operators import derived, networks
from shelfmark.sources.partitioned import MAX_ROWS_PER_FILE
from shelfmark.sources.tables import (
    WriteReport,
    read_table,
    repartition_if_small,
    write_table,
)

log = logging.getLogger(__name__)

BUILDERS = {
    **derived.WORK_TABLES,
    "work_author_first_institution": derived.work_author_first_institution,
    "author_affiliation_years": derived.author_affiliation_years,
    "work_cited_by_pages": networks.cited_by_pages,
}


def derive_table(
    spark: SparkSession,
    name: str,
    source: str,
    target: str,
    max_rows_per_file: int = MAX_ROWS_PER_FILE,
    **options: object,
) -> WriteReport:
    """Build one of the `BUILDERS` tables from a base table given as a file, folder or glob pattern.

    Overwrites any previous build of the same table in `target`, whether complete or partial.
    """
    derived_df = BUILDERS[name](
        repartition_if_small(read_table(spark, source)), **options
    )
    metrics = _coverage_metrics(derived_df)
    report = write_table(
        derived_df, target, max_rows_per_file, owner=f"table {name}", **metrics
    )
    log.info("Built %s: %s", name, report)
    return report


def derive_tables(
    spark: SparkSession,
    source: str,
    target: str,
    names: Iterable[str] = derived.WORK_TABLES,
    native_key: str = derived.NATIVE_KEY,
) -> dict[str, WriteReport]:
    """Build `<target>/<name>` for each name. Each build reads only the columns it needs.

    `native_key` is the key in `ids` that holds the catalogue's native id.
    """

    def build_table(name: str) -> tuple[str, WriteReport]:
        options = {"native_key": native_key} if name == "work_ids" else {}
        return name, derive_table(spark, name, source, f"{target}/{name}", **options)

    return dict(run_concurrently(spark, build_table, names))


def load_and_derive(
    spark: SparkSession,
    source: str,
    target: str,
    contract: Contract,
    quarantine: str | None = None,
    **options: object,
) -> dict[str, WriteReport]:
    """Load raw works into `<target>/works`, then build the analysis tables under `target`.

    A rerun resumes the load and rebuilds the tables. `options` are passed to `derive_tables`.
    """
    load_report = load_partitioned(
        spark, source, f"{target}/works", contract, quarantine
    )
    return derive_tables(spark, load_report.path, target, **options)


def _coverage_metrics(df: DataFrame) -> dict[str, Column]:
    if "abstract" not in df.columns:
        return {}
    return {
        "with_abstract": count("abstract"),
        "abstract_pct": expr("100 * count(abstract) / greatest(count(*), 1)"),
    }
