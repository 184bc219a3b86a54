"""Denormalized table with one row per paper and its source, author and citation metrics."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, expr

from shelfmark.operators.skew import salted_lookup_join
from shelfmark.operators.works import (
    CitationGraph,
    author_ids,
    field_id,
    institution_ids,
    oa_status,
    source_id,
)
from shelfmark.sources.scratch import materialize

EARLY_YEARS = 2


def paper_analysis(
    works: DataFrame, authors: DataFrame, institutions: DataFrame, sources: DataFrame
) -> DataFrame:
    """Enrich each current work from the author, institution and source tables (one row per id).

    `source_citations` and `top_author_citations` are the catalogue's counts for its source and its
    most cited author. `mean_reference_age` is in years, and `early_citations` come from works of
    the same year or the next `EARLY_YEARS`. Missing data yields 0 for computed counts, an empty
    country array and null otherwise. Lookups are salted to handle skew from a hot source or author.
    """
    citation_graph = CitationGraph(
        works,
        "publication_year",
        primary_field_id=field_id(),
        oa_status=oa_status(),
        source_id=source_id(),
        authors=author_ids(),
        institutions=institution_ids(),
    )

    def aggregate_by_work(ids_col: str, lookup: DataFrame, agg_sql: str) -> DataFrame:
        exploded = citation_graph.works.select("work_id", explode(ids_col).alias("id"))
        joined = salted_lookup_join(exploded, lookup, "id", spread_by="work_id")
        return joined.groupBy("work_id").agg(expr(agg_sql))

    top_authors = aggregate_by_work(
        "authors", authors, "max(cited_by_count) AS top_author_citations"
    )
    countries = aggregate_by_work(
        "institutions", institutions, "collect_set(country_code) AS countries"
    )
    source_citations = sources.selectExpr(
        "id AS source_id", "cited_by_count AS source_citations"
    )
    return (
        salted_lookup_join(
            citation_graph.works, source_citations, "source_id", spread_by="work_id"
        )
        .join(top_authors, "work_id", "left")
        .join(countries, "work_id", "left")
        .join(_citation_timing(citation_graph), "work_id", "left")
        .selectExpr(
            "work_id",
            "publication_year",
            "primary_field_id",
            "oa_status",
            "source_id",
            "source_citations",
            "bigint(coalesce(array_size(authors), 0)) AS team_size",
            "top_author_citations",
            "coalesce(sort_array(countries), array()) AS institution_countries",
            "mean_reference_age",
            "coalesce(early_citations, 0) AS early_citations",
        )
    )


def _citation_timing(citation_graph: CitationGraph) -> DataFrame:
    """Compute each work's mean reference age and early citation count.

    One join provides citation ages for both. Decimal arithmetic avoids overflow on extreme years.
    """
    years = citation_graph.works.selectExpr(
        "work_id AS cited", "publication_year AS cited_year"
    )
    citations = salted_lookup_join(
        citation_graph.mentions("publication_year"), years, "cited", spread_by="citing"
    )
    age_sql = "CAST(publication_year AS decimal(20)) - cited_year AS age"
    ages = materialize(
        citations.selectExpr("citing", "cited", age_sql).dropna(), "citation_ages"
    )
    mean_reference_ages = ages.groupBy(col("citing").alias("work_id")).agg(
        expr("double(sum(age)) / count(*) AS mean_reference_age")
    )
    early_citations = ages.filter(col("age").between(0, EARLY_YEARS))
    early_counts = (
        early_citations.groupBy("cited").count().toDF("work_id", "early_citations")
    )
    return mean_reference_ages.join(early_counts, "work_id", "full")
