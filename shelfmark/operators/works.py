"""Select each work's latest version and extract its links to authors, fields and other works."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_remove,
    coalesce,
    col,
    count,
    flatten,
    lit,
    monotonically_increasing_id,
)

from shelfmark.functions.nested import decode
from shelfmark.operators.ranking import deduplicate_by_key
from shelfmark.session import with_tuned_session
from shelfmark.sources.scratch import materialize


def current_works(
    works: DataFrame, *columns: str, **derived_columns: Column
) -> DataFrame:
    """Return `work_id` and the given columns from each id's row with the latest `updated_date`.

    Columns are derived before deduplication, so only the values decoded from the wide JSON columns
    are shuffled. The result uses the library's settings regardless of the caller's session, so
    downstream joins skewed on a work, author or source are split across tasks.
    """
    aliased_columns = (column.alias(name) for name, column in derived_columns.items())
    versions = with_tuned_session(works).select(
        col("id").alias("work_id"),
        col("updated_date").alias("_version"),
        *columns,
        *aliased_columns
    )
    return deduplicate_by_key(versions, ["work_id"], ["_version"]).drop("_version")


def distinct_items(items: Column | str) -> Column:
    """Return a scalar array's distinct non-null items. For structs, Spark takes quadratic time."""
    return array_distinct(array_compact(items))


def flatten_items(arrays: Column | str) -> Column:
    """Flatten an array of arrays, skipping null inner arrays."""
    return flatten(array_compact(arrays))


def author_ids() -> Column:
    return distinct_items(
        decode("authorships", [{"author": {"id": str}}])["author"]["id"]
    )


def institution_ids() -> Column:
    authorships = decode("authorships", [{"institutions": [{"id": str}]}])
    return distinct_items(flatten_items(authorships["institutions"])["id"])


def referenced_work_ids() -> Column:
    """Return the distinct ids in a work's reference list, excluding self-references."""
    return array_remove(distinct_items(decode("referenced_works", [str])), col("id"))


def field_id() -> Column:
    """Return the research field id of a work's primary topic."""
    return decode("primary_topic", {"field": {"id": str}})["field"]["id"]


def source_id() -> Column:
    """Return the journal or repository id of a work's primary location."""
    return decode("primary_location", {"source": {"id": str}})["source"]["id"]


def oa_status() -> Column:
    return decode("open_access", {"oa_status": str})["oa_status"]


def citation_count() -> Column:
    """Return a work's citation count as reported by the catalogue, or 0 if null."""
    return coalesce("cited_by_count", lit(0))


class CitationGraph:
    """Graph of current `works`, with selected columns, and `citations` as (citing, cited) edges.

    A citation is a distinct pair of different works that are both in the table. Works are decoded
    and materialized once, which also lets Spark split a highly cited work across tasks. Each gets
    a surrogate key, `number`, usable as a citing or cited column and cheaper to shuffle than its id.
    """

    def __init__(self, works: DataFrame, *columns: str, **derived_columns: Column):
        current = current_works(
            works, *columns, **derived_columns, listed=referenced_work_ids()
        )
        numbered = current.withColumn("number", monotonically_increasing_id())
        self._stored = materialize(numbered, "citation_graph")
        self.works = self._stored.drop("listed", "number")

    def mentions(self, *citing_columns: str) -> DataFrame:
        """Return edges without checking that `cited` exists, for callers that join on it anyway."""
        edge_columns = ("work_id AS citing", "explode(listed) AS cited")
        return self._stored.selectExpr(*edge_columns, *citing_columns)

    def citations(
        self, *citing_columns: str, cited_columns: Sequence[str] = ()
    ) -> DataFrame:
        known_works = self._stored.selectExpr("work_id AS cited", *cited_columns)
        join_type = "inner" if cited_columns else "left_semi"
        return self.mentions(*citing_columns).join(known_works, "cited", join_type)

    def received(self, *citing_columns: str) -> DataFrame:
        """Count `citations` by cited `work_id` and `citing_columns`, including unknown ids."""
        references = self._stored.selectExpr(
            "explode(listed) AS work_id", *citing_columns
        )
        return references.groupBy(*references.columns).agg(
            count("*").alias("citations")
        )
