"""Data quality checks for contracts, ids, counts and referential integrity."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_size,
    bool_or,
    col,
    concat_ws,
    count,
    count_if,
    create_map,
    expr,
    inline,
    lit,
    startswith,
    struct,
    substring,
    try_element_at,
)

from shelfmark.contracts import COLUMN_TYPES, FIELD_NAME_PATTERN
from shelfmark.functions.abstracts import audit_index, rebuild_abstract
from shelfmark.functions.nested import decode
from shelfmark.operators.works import (
    CitationGraph,
    current_works,
    distinct_items,
    flatten_items,
)
from shelfmark.sources.frames import create_local_df

LINK_KINDS = ("works", "authors", "institutions", "sources", "topics")


def validate_drafts(drafts: DataFrame) -> DataFrame:
    """Count invalid field names and types per draft contract and report the first error.

    `drafts` has columns (draft_id, field_no, field_name, field_type).
    """
    is_valid_name = col("field_name").rlike(rf"\A{FIELD_NAME_PATTERN}\z")
    is_valid_type = col("field_type").isin(*COLUMN_TYPES)
    flagged_fields = drafts.withColumns(
        {
            "bad_name": ~is_valid_name.eqNullSafe(True),
            "bad_type": ~is_valid_type.eqNullSafe(True),
        }
    )
    return (
        flagged_fields.groupBy("draft_id")
        .agg(
            expr("count(*) AS field_count"),
            expr("count_if(bad_name) AS bad_names"),
            expr("count_if(bad_type) AS bad_types"),
            expr("NOT bool_or(bad_name OR bad_type) AS is_valid"),
            expr("min(IF(bad_name OR bad_type, field_no, NULL)) AS first_fault_no"),
            expr("min(IF(bad_name, field_no, NULL)) AS first_bad_name_no"),
        )
        .selectExpr(
            "* EXCEPT (first_bad_name_no)",
            """CASE WHEN first_fault_no = first_bad_name_no THEN 'name'
                    WHEN NOT is_valid THEN 'type' END AS first_fault""",
        )
    )


def check_ids(
    lines: DataFrame, prefix: str, entity_prefixes: Mapping[str, str]
) -> DataFrame:
    """Count null, wrongly prefixed and duplicate ids per entity in (entity, is_good, id) rows.

    An id must start with `prefix`, followed by the entity's entry in `entity_prefixes`, if any.
    """
    prefix_map = create_map(
        *(lit(text) for item in entity_prefixes.items() for text in item)
    )
    expected_prefix = concat_ws(
        "", lit(prefix), try_element_at(prefix_map, col("entity"))
    )
    id_counts = lines.groupBy("entity", "id").agg(count_if("is_good").alias("holders"))
    return (
        id_counts.withColumn("misprefixed", ~startswith("id", expected_prefix))
        .groupBy("entity")
        .agg(
            expr("sum(holders) AS records"),
            expr("sum(IF(id IS NULL, holders, 0)) AS null_ids"),
            expr("sum(IF(misprefixed, holders, 0)) AS bad_prefix_ids"),
            expr("count_if(id IS NOT NULL AND holders > 1) AS repeated_ids"),
        )
        .withColumn("passed", expr("null_ids = 0 AND bad_prefix_ids = 0"))
    )


def count_non_nulls(df: DataFrame, *group_keys: str) -> DataFrame:
    """Compute `row_count` and `non_null_values` per group and non-key column in a single scan."""
    count_exprs = (
        f"struct('{name}' AS field_name, count(`{name}`) AS non_null_values)"
        for name in df.columns
        if name not in group_keys
    )
    return (
        df.groupBy(*group_keys)
        .agg(
            count("*").alias("row_count"),
            expr(f"array({', '.join(count_exprs)}) AS counts"),
        )
        .selectExpr(*group_keys, "row_count", "inline(counts)")
        .select(*group_keys, "field_name", "row_count", "non_null_values")
    )


def monthly_fill_rates(works: DataFrame) -> DataFrame:
    """Compute the fraction of non-null values per column and month of `updated_date`."""
    with_month = works.withColumn("update_month", substring("updated_date", 1, 7))
    non_null_counts = count_non_nulls(with_month, "update_month")
    return non_null_counts.withColumn("fill_rate", expr("non_null_values / row_count"))


def abstract_index_audit(works: DataFrame) -> DataFrame:
    """Report why each current work's abstract can or cannot be rebuilt, with gaps and conflicts."""
    audited = current_works(works, audit=audit_index("abstract_inverted_index"))
    return audited.select("work_id", "audit.*")


def abstract_coverage(works: DataFrame) -> DataFrame:
    """Count current works, and those with a readable abstract, by publication year and language."""
    has_abstract = rebuild_abstract("abstract_inverted_index").isNotNull()
    return (
        current_works(works, "publication_year", "language", readable=has_abstract)
        .groupBy("publication_year", "language")
        .agg(
            count("*").alias("works_count"), count_if("readable").alias("with_abstract")
        )
        .withColumn("abstract_pct", expr("100 * with_abstract / works_count"))
    )


def declared_counts_audit(works: DataFrame) -> DataFrame:
    """Find declared counts in current works that differ from the size of the matching array.

    Arrays that cannot be parsed are skipped.
    """
    authorships = decode(
        "authorships", [{"institutions": [{"id": str}], "countries": [str]}]
    )
    arrays_by_count_column = {
        "authors_count": col("team"),
        "institutions_distinct_count": _institution_ids("team"),
        "countries_distinct_count": distinct_items(flatten_items("team.countries")),
        "referenced_works_count": decode("referenced_works", [str]),
        "locations_count": decode("locations", [{}]),
        "topics_count": decode("topics", [{}]),
    }
    checks = array(
        *(
            struct(
                lit(name).alias("count_name"),
                col(name).alias("declared_count"),
                array_size(items).cast("long").alias("actual_count"),
            )
            for name, items in arrays_by_count_column.items()
        )
    )
    mismatches = F.filter(
        checks, lambda check: check["declared_count"] != check["actual_count"]
    )
    audited = current_works(works.withColumn("team", authorships), failed=mismatches)
    return audited.select("work_id", inline("failed"))


def citation_count_reconcile(works: DataFrame) -> DataFrame:
    """Compare each current work's declared citation count with its yearly sum and observed count."""
    yearly_counts = decode("counts_by_year", [{"cited_by_count": int}])[
        "cited_by_count"
    ]
    yearly_sum = aggregate(
        array_compact(yearly_counts), lit(0).cast("long"), lambda acc, x: acc + x
    )
    graph = CitationGraph(works, "cited_by_count", yearly_sum=yearly_sum)
    return graph.works.join(graph.received(), "work_id", "left").selectExpr(
        "work_id",
        "cited_by_count AS declared_count",
        "coalesce(yearly_sum, 0) AS yearly_sum",
        "coalesce(citations, 0) AS observed_count",
        "cited_by_count - coalesce(citations, 0) AS unexplained",
    )


def link_integrity(works: DataFrame, records: DataFrame) -> DataFrame:
    """Count total and dangling links and targets of the current works, per link kind.

    `records` has the (entity, id) of the authors, institutions, sources and topics that exist.
    """
    authorships = decode(
        "authorships", [{"author": {"id": str}, "institutions": [{"id": str}]}]
    )
    work_links = current_works(
        works.withColumn("team", authorships),
        to_works=distinct_items(decode("referenced_works", [str])),
        to_authors=distinct_items("team.author.id"),
        to_institutions=_institution_ids("team"),
        to_sources=distinct_items(
            decode("locations", [{"source": {"id": str}}])["source"]["id"]
        ),
        to_topics=distinct_items(decode("topics", [{"id": str}])["id"]),
    )
    stack_args = ", ".join(f"'{kind}', to_{kind}" for kind in LINK_KINDS)
    unpivoted = work_links.selectExpr(
        f"stack({len(LINK_KINDS)}, {stack_args}) AS (link_kind, ids)"
    )
    links = unpivoted.selectExpr(
        "link_kind", "explode(ids) AS id", "1 AS links", "false AS exists"
    )
    # Add a null-id placeholder per kind so that kinds with no links still appear in the result.
    placeholders = create_local_df(
        works.sparkSession, ([kind] for kind in LINK_KINDS), entity=str, id=str
    )
    known_ids = (
        records.select("entity", "id")
        .union(works.selectExpr("'works'", "id"))
        .union(placeholders)
    )
    # Union and aggregate instead of joining to avoid skew on heavily referenced ids.
    target_counts = (
        links.union(known_ids.selectExpr("*", "0", "true"))
        .groupBy("link_kind", "id")
        .agg(F.sum("links").alias("links"), bool_or("exists").alias("exists"))
    )
    return target_counts.groupBy("link_kind").agg(
        expr("sum(links) AS links"),
        expr("count_if(links > 0) AS targets"),
        expr("sum(IF(exists, 0, links)) AS dangling_links"),
        expr("count_if(NOT exists) AS dangling_targets"),
    )


def _institution_ids(authorships_column: str) -> Column:
    return distinct_items(flatten_items(f"{authorships_column}.institutions")["id"])
