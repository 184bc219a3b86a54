"""Publication, citation and mobility metrics for authors and institutions, from current works."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    get,
    inline,
    lag,
    size,
    struct,
    transform,
    try_divide,
)

from shelfmark.functions.nested import decode
from shelfmark.operators.pairs import find_shared_items
from shelfmark.operators.works import (
    CitationGraph,
    author_ids,
    citation_count,
    current_works,
    distinct_items,
    flatten_items,
)


def author_metrics(works: DataFrame) -> DataFrame:
    """Compute works, first-author works, career span, citations, h- and i10-index per author."""
    authorships = decode(
        "authorships", [{"author_position": str, "author": {"id": str}}]
    )
    papers = current_works(
        works, "publication_year", cited=citation_count(), team=authorships
    )
    author_works = (
        papers.selectExpr("work_id", "publication_year", "cited", "inline(team)")
        .filter("author.id IS NOT NULL")
        .groupBy(
            "work_id", "publication_year", "cited", col("author.id").alias("author_id")
        )
        .agg(expr("bool_or(author_position = 'first') AS leads"))
    )
    # Pre-aggregate so the h-index window only sorts each author's distinct citation counts.
    citation_histogram = author_works.groupBy("author_id", "cited").agg(
        count("*").alias("works"),
        count_if("leads").alias("led"),
        F.min("publication_year").alias("first_year"),
        F.max("publication_year").alias("last_year"),
    )
    citation_window = Window.partitionBy("author_id").orderBy(desc("cited"))
    return (
        citation_histogram.withColumn(
            "works_at_least", F.sum("works").over(citation_window)
        )
        .groupBy("author_id")
        .agg(
            expr("sum(works) AS works_count"),
            expr("sum(led) AS first_author_works"),
            expr("min(first_year) AS first_year"),
            expr("max(last_year) AS last_year"),
            expr("sum(works * cited) AS citations"),
            expr("greatest(max(least(cited, works_at_least)), 0) AS h_index"),
            expr("sum(IF(cited >= 10, works, 0)) AS i10_index"),
        )
    )


def author_self_citations(works: DataFrame) -> DataFrame:
    """Count each author's citations and self-citations (those from works they also wrote)."""
    graph = CitationGraph(works, authors=author_ids())
    author_citations = graph.works.join(graph.received(), "work_id", "left").selectExpr(
        "explode(authors) AS author_id",
        "coalesce(citations, 0) AS citations",
        "0 AS own",
    )
    edges = graph.mentions().selectExpr("citing AS a", "cited AS b")
    work_authors = graph.works.selectExpr("work_id AS node", "authors AS items")
    self_citations = find_shared_items(edges, work_authors).selectExpr(
        "item AS author_id", "0 AS citations", "1 AS own"
    )
    return (
        author_citations.union(self_citations)
        .groupBy("author_id")
        .agg(
            F.sum("citations").alias("citations"), F.sum("own").alias("self_citations")
        )
        .withColumn("self_share", try_divide("self_citations", "citations"))
    )


def author_moves(works: DataFrame) -> DataFrame:
    """Return the years in which an author's primary institution changed.

    A year's primary institution is the one listed first in most works; ties go to the lowest id.
    """
    authorships = decode(
        "authorships", [{"author": {"id": str}, "institutions": [{"id": str}]}]
    )
    affiliations = transform(
        authorships,
        lambda authorship: struct(
            authorship["author"]["id"].alias("author_id"),
            get(authorship["institutions"], 0)["id"].alias("institution_id"),
        ),
    )
    primary_institutions = (
        current_works(works, "publication_year", posts=affiliations)
        .selectExpr("work_id", "publication_year AS to_year", "inline(posts)")
        .dropna()
        .distinct()
        .groupBy("author_id", "to_year", "institution_id")
        .count()
        .groupBy("author_id", "to_year")
        .agg(
            expr(
                "min(struct(-count, institution_id)).institution_id AS to_institution_id"
            )
        )
    )
    author_window = Window.partitionBy("author_id").orderBy("to_year")
    return primary_institutions.select(
        "author_id",
        "to_year",
        lag("to_year").over(author_window).alias("from_year"),
        lag("to_institution_id").over(author_window).alias("from_institution_id"),
        "to_institution_id",
    ).filter("from_institution_id <> to_institution_id")


def institution_output(works: DataFrame) -> DataFrame:
    """Compute full, fractional and corresponding-author work counts per institution and year.

    Each of a work's n authorships has weight 1/n, split equally among that author's institutions.
    """
    authorships = decode(
        "authorships", [{"is_corresponding": bool, "institutions": [{"id": str}]}]
    )
    affiliations = (
        current_works(works, "publication_year", team=authorships)
        .filter("publication_year IS NOT NULL")
        .withColumn("team_size", size("team"))
        .select("work_id", "publication_year", "team_size", inline("team"))
        .withColumn("named", distinct_items("institutions.id"))
        .withColumn("institution_id", explode("named"))
    )
    work_shares = affiliations.groupBy(
        "institution_id", "publication_year", "work_id"
    ).agg(
        expr("sum(1 / team_size / size(named)) AS share"),
        expr("bool_or(is_corresponding) AS corresponds"),
    )
    return work_shares.groupBy("institution_id", "publication_year").agg(
        count("*").alias("works_count"),
        F.sum("share").alias("fractional_works"),
        count_if("corresponds").alias("corresponding_works"),
    )


def institution_lineage_rollup(works: DataFrame, institutions: DataFrame) -> DataFrame:
    """Count distinct works per institution, both directly and including its descendants.

    `institutions` has one row of (id, display_name, country_code) per institution.
    """
    authorships = decode(
        "authorships", [{"institutions": [{"id": str, "lineage": [str]}]}]
    )
    with_institutions = works.withColumn(
        "bodies", flatten_items(authorships["institutions"])
    )
    papers = current_works(
        with_institutions,
        cited=citation_count(),
        direct=distinct_items("bodies.id"),
        above=distinct_items(flatten_items("bodies.lineage")),
    )
    # array_union puts direct affiliations first, so they can be identified by position.
    explode_expr = "posexplode(array_union(direct, above)) AS (place, id)"
    totals = (
        papers.withColumn("direct_count", size("direct"))
        .selectExpr("cited", "direct_count", explode_expr)
        .groupBy("id")
        .agg(
            expr("count_if(place < direct_count) AS direct_works"),
            count("*").alias("total_works"),
            F.sum("cited").alias("total_citations"),
        )
    )
    return totals.join(institutions, "id", "left").selectExpr(
        "id AS institution_id", "display_name", "country_code", *totals.columns[1:]
    )
