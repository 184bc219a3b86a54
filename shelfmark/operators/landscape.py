"""Publication statistics by source, open access status, topic and funder, plus phrase search."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    explode,
    expr,
    inline,
    lit,
    struct,
    transform,
)

from shelfmark.functions.abstracts import rebuild_abstract
from shelfmark.functions.nested import decode
from shelfmark.functions.words import count_phrase_matches
from shelfmark.operators.derived import TOPIC_SHAPE, TOPIC_LEVELS
from shelfmark.operators.works import (
    citation_count,
    current_works,
    distinct_items,
    oa_status,
)
from shelfmark.sources.scratch import materialize


def open_access_trend(works: DataFrame) -> DataFrame:
    """Compute each open access status's share of works per year and its year-over-year change.

    The change is null if the previous year has no works at all.
    """
    status = coalesce(oa_status(), lit("unknown"))
    counts = (
        current_works(works, "publication_year", oa_status=status)
        .filter("publication_year IS NOT NULL")
        .groupBy("publication_year", "oa_status")
        .agg(count("*").alias("works_count"))
    )
    year_total = F.sum("works_count").over(Window.partitionBy("publication_year"))
    shares = materialize(
        counts.withColumn("year_share", col("works_count") / year_total), "shares"
    )
    prev_shares = shares.selectExpr(
        "try_add(publication_year, 1) AS publication_year",
        "oa_status",
        "year_share AS before",
    )
    default_shares = prev_shares.select(
        "publication_year", lit(0.0).alias("no_share")
    ).distinct()
    return (
        shares.join(prev_shares, ["publication_year", "oa_status"], "left")
        .join(default_shares, "publication_year", "left")
        .selectExpr(
            *shares.columns, "year_share - coalesce(before, no_share) AS share_change"
        )
    )


def source_location_coverage(works: DataFrame) -> DataFrame:
    """Count each source's works: total, open, with a PDF, licensed, and open only there."""
    location_schema = {
        "is_oa": bool,
        "pdf_url": str,
        "license": str,
        "source": {"id": str},
    }
    locations = transform(
        decode("locations", [location_schema]),
        lambda location: struct(
            location["source"]["id"].alias("source_id"),
            location["is_oa"].alias("is_open"),
            location["pdf_url"].isNotNull().alias("has_pdf"),
            location["license"].isNotNull().alias("is_licensed"),
        ),
    )
    per_work = (
        current_works(works, copies=locations)
        .selectExpr(
            "*", "array_distinct(filter(copies, c -> c.is_open).source_id) AS open_at"
        )
        .selectExpr("work_id", "size(open_at) = 1 AS open_once", "inline(copies)")
        .filter("source_id IS NOT NULL")
        .groupBy("source_id", "work_id", "open_once")
        .agg(
            *(
                bool_or(flag).alias(flag)
                for flag in ("is_open", "has_pdf", "is_licensed")
            )
        )
    )
    return per_work.groupBy("source_id").agg(
        expr("count(*) AS hosted_works"),
        expr("count_if(is_open) AS open_works"),
        expr("count_if(has_pdf) AS pdf_works"),
        expr("count_if(is_licensed) AS licensed_works"),
        expr("count_if(is_open AND open_once) AS sole_open_works"),
    )


def topic_hierarchy_rollup(works: DataFrame) -> DataFrame:
    """Roll up distinct works, their citations and scores by topic, subfield, field and domain."""
    ancestors_sql = ", ".join(
        f"'{level}', {level}.id, {level}.display_name" for level in TOPIC_LEVELS
    )
    unpivot_sql = (
        f"stack({len(TOPIC_LEVELS) + 1}, 'topic', id, display_name, {ancestors_sql})"
    )
    per_work = (
        current_works(
            works, cited=citation_count(), topics=decode("topics", [TOPIC_SHAPE])
        )
        .selectExpr("work_id", "cited", "inline(topics)")
        .selectExpr(
            "work_id", "cited", "score", f"{unpivot_sql} AS (level_name, node_id, name)"
        )
        .filter("node_id IS NOT NULL")
        .groupBy("level_name", "node_id", "work_id", "cited")
        .agg(F.min("name").alias("name"), F.sum("score").alias("score"))
    )
    return per_work.groupBy("level_name", "node_id").agg(
        expr("min(name) AS display_name"),
        expr("count(*) AS works_count"),
        expr("sum(cited) AS citations"),
        expr("coalesce(sum(score), 0) AS score_sum"),
    )


def funder_outputs(awards: DataFrame, works: DataFrame) -> DataFrame:
    """Count each funder's awards and distinct funded works, with citation and open access totals.

    `awards` has one row per award, with `funder` and `funded_outputs` as JSON strings.
    """
    grants = awards.select(
        decode("funder", {"id": str})["id"].alias("funder_id"),
        distinct_items(decode("funded_outputs", [str])).alias("outputs"),
    )
    grants = materialize(grants, "grants").filter("funder_id IS NOT NULL")
    is_open = decode("open_access", {"is_oa": bool})["is_oa"]
    output_totals = (
        grants.select("funder_id", explode("outputs").alias("work_id"))
        .distinct()
        .join(
            current_works(works, cited=citation_count(), is_open=is_open),
            "work_id",
            "left",
        )
        .groupBy("funder_id")
        .agg(
            expr("count(*) AS listed_outputs"),
            expr("count(cited) AS known_outputs"),
            expr("sum(cited) AS citations"),
            expr("count_if(is_open) AS open_outputs"),
        )
    )
    award_counts = grants.groupBy("funder_id").agg(count("*").alias("award_count"))
    return award_counts.join(output_totals, "funder_id", "left").fillna(0)


def filter_by_phrase(works: DataFrame, phrase: Sequence[str]) -> DataFrame:
    """Return current works whose title or abstract contains the words of `phrase` consecutively."""
    abstract_array = array(rebuild_abstract("abstract_inverted_index"))
    candidates = transform(
        abstract_array,
        lambda abstract: struct(
            "doi",
            "publication_year",
            "title",
            abstract.alias("abstract"),
            count_phrase_matches("title", phrase).alias("title_hits"),
            count_phrase_matches(abstract, phrase).alias("abstract_hits"),
        ),
    )
    # A non-matching version must still supersede older ones, but its text need not be shuffled.
    matches = F.filter(
        candidates, lambda paper: paper["title_hits"] + paper["abstract_hits"] > 0
    )
    return current_works(works, hits=matches).select("work_id", inline("hits"))
