"""Citation metrics for papers, fields and sources, computed from the current works."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    count_distinct,
    desc,
    expr,
    first,
)

from shelfmark.functions.nested import decode
from shelfmark.operators.ranking import top_n_per_group
from shelfmark.operators.works import CitationGraph, current_works, field_id, source_id
from shelfmark.sources.scratch import materialize


def top_cited_works(works: DataFrame, count: int = 5) -> DataFrame:
    """Return the `count` most cited works per field and year, breaking ties by lowest id."""
    group_cols = ["field_id", "publication_year"]
    work_cols = ("publication_year", "title", "cited_by_count")
    papers = current_works(works, *work_cols, field_id=field_id())
    ranked = top_n_per_group(
        papers.dropna(subset=[*group_cols, "cited_by_count"]),
        group_cols,
        [desc("cited_by_count"), "work_id"],
        count,
    )
    return ranked.select(*group_cols, "place", "work_id", "title", "cited_by_count")


def field_normalized_citations(works: DataFrame) -> DataFrame:
    """Compute each work's mean-normalized citations and percentile by field, year and type."""
    group_cols = ["field_id", "publication_year", "type"]
    papers = current_works(
        works, "publication_year", "type", "cited_by_count", field_id=field_id()
    )
    papers = materialize(papers.dropna(), "peers")
    # Window over a histogram of citation counts, not individual works, to keep partitions small.
    peer_window = Window.partitionBy(*group_cols)
    histogram = (
        papers.groupBy(*group_cols, "cited_by_count")
        .count()
        .withColumns(
            {
                "peer_count": F.sum("count").over(peer_window),
                "peer_citations": expr("sum(double(cited_by_count) * count)").over(
                    peer_window
                ),
                "below": F.sum("count").over(peer_window.orderBy("cited_by_count"))
                - col("count"),
            }
        )
    )
    return papers.join(histogram, [*group_cols, "cited_by_count"]).selectExpr(
        "work_id",
        "field_id",
        "peer_count",
        "peer_citations / peer_count AS expected_citations",
        "try_divide(cited_by_count, peer_citations / peer_count) AS normalized_citations",
        "below / peer_count AS percentile",
    )


def citation_age_curve(works: DataFrame) -> DataFrame:
    """Compute citations and cumulative citations per work by publication year and citation age."""
    yearly_counts = decode("counts_by_year", [{"year": int, "cited_by_count": int}])
    valid_sql = "filter(yearly, item -> item.year IS NOT NULL AND item.cited_by_count IS NOT NULL)"
    # Add a null-age row per work so the same aggregation also counts each year's total works.
    by_age = (
        current_works(works, "publication_year", yearly=yearly_counts)
        .filter("publication_year IS NOT NULL")
        .selectExpr(
            "work_id",
            "publication_year",
            f"inline_outer(concat({valid_sql}, array(NULL)))",
        )
        .groupBy("publication_year", expr("year - publication_year AS age"))
        .agg(
            F.sum("cited_by_count").alias("citations"),
            count_distinct("work_id").alias("cited_works"),
        )
    )
    age_window = Window.partitionBy("publication_year").orderBy(asc_nulls_first("age"))
    cumulative = F.sum("citations").over(age_window)
    return by_age.withColumns(
        {
            "cumulative_citations": cumulative,
            "cumulative_per_work": cumulative / first("cited_works").over(age_window),
        }
    ).filter("age IS NOT NULL")


def field_citation_flows(works: DataFrame) -> DataFrame:
    """Count citations per citing and cited field, with their share of the citing field's total."""
    citation_graph = CitationGraph(works, field_id=field_id())
    flows = (
        citation_graph.received("field_id AS citing_field_id")
        .join(citation_graph.works, "work_id")
        .dropna()
        .groupBy("citing_field_id", col("field_id").alias("cited_field_id"))
        .agg(F.sum("citations").alias("citations"))
    )
    outgoing_total = F.sum("citations").over(Window.partitionBy("citing_field_id"))
    return flows.withColumn("citing_share", col("citations") / outgoing_total)


def source_two_year_citedness(works: DataFrame) -> DataFrame:
    """Compute each source's yearly mean citations to works published in the previous two years."""
    citation_graph = CitationGraph(works, "publication_year", source_id=source_id())
    next_years_sql = "array(try_add(publication_year, 1), try_add(publication_year, 2))"
    items = citation_graph.works.dropna().selectExpr(
        "*", f"explode({next_years_sql}) AS citing_year"
    )
    years = citation_graph.works.selectExpr(
        "publication_year AS citing_year"
    ).distinct()
    yearly_citations = citation_graph.received("publication_year AS citing_year")
    return (
        items.join(yearly_citations, ["work_id", "citing_year"], "left")
        .groupBy("source_id", "citing_year")
        .agg(
            F.count("*").alias("item_count"),
            expr("coalesce(sum(citations), 0) AS citations"),
        )
        .join(years, "citing_year", "left_semi")
        .selectExpr(
            "source_id",
            "citing_year",
            "item_count",
            "citations",
            "citations / item_count AS mean_citedness",
        )
    )
