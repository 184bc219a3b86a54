"""Research funding links and article processing charges (APCs) by publisher.

`awards`, `funders` and `publishers` are base tables with one row per id.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    inline,
    lit,
    nvl,
    sort_array,
    when,
)

from shelfmark.functions.nested import decode
from shelfmark.operators.skew import salted_lookup_join
from shelfmark.operators.works import current_works, distinct_items
from shelfmark.sources.scratch import Checkpoint, materialize

_FEE_SCHEMA = {"value": int, "currency": str}


def work_funding(works: DataFrame, awards: DataFrame, funders: DataFrame) -> DataFrame:
    """Combine all funding records into one row per current work and funder.

    `named_by_work` is true if the funder appears in the work's grants, funders or awards, and
    `listed_by_award` if one of its awards lists the work as an output. `award_numbers` come from
    the grants and from the funder's awards that reference, or are referenced by, the work.
    """
    declared_funding = current_works(
        works,
        grants=decode("grants", [{"funder": str, "award_id": str}]),
        funders=decode("funders", [{"id": str}]),
        awards=decode("awards", [{"id": str, "funder_id": str}]),
    )
    declared_funding = materialize(declared_funding, "stated_funding")
    parsed_awards = awards.select(
        col("id").alias("award"),
        decode("funder", {"id": str})["id"].alias("funder_id"),
        "funder_award_id",
        distinct_items(decode("funded_outputs", [str])).alias("outputs"),
    )
    parsed_awards = materialize(parsed_awards, "awards")

    def explode_funding(col_name: str) -> DataFrame:
        return declared_funding.select("work_id", inline(col_name))

    outputs = parsed_awards.withColumn("work_id", explode("outputs")).drop("outputs")
    work_ids = declared_funding.select("work_id", lit(True).alias("is_known"))
    known_outputs = salted_lookup_join(
        outputs, work_ids, "work_id", spread_by="award"
    ).filter("is_known")
    award_refs = explode_funding("awards").selectExpr("work_id", "id AS award")
    work_awards = salted_lookup_join(
        award_refs, parsed_awards, "award", spread_by="work_id"
    )
    links = (
        _evidence(explode_funding("grants"), "funder", "award_id", named=True)
        .union(_evidence(explode_funding("funders"), "id", named=True))
        .union(_evidence(explode_funding("awards"), "funder_id", named=True))
        .union(_evidence(known_outputs, "funder_id", "funder_award_id", listed=True))
        .union(_evidence(work_awards, "funder_id", "funder_award_id"))
        .groupBy("work_id", "funder_id")
        .agg(
            bool_or("named").alias("named_by_work"),
            bool_or("listed").alias("listed_by_award"),
            sort_array(collect_set("number")).alias("award_numbers"),
        )
        .filter("named_by_work OR listed_by_award")
    )
    names = funders.selectExpr("id AS funder_id", "display_name AS funder_name")
    return salted_lookup_join(
        materialize(links, "funding"), names, "funder_id", "work_id"
    ).select(
        "work_id",
        "funder_id",
        "funder_name",
        "named_by_work",
        "listed_by_award",
        "award_numbers",
    )


def publisher_fee_totals(works: DataFrame, publishers: DataFrame) -> DataFrame:
    """Sum the APCs of current works by publishing group, year and currency.

    Use the amount paid, falling back to the list price. Currencies are not converted, and totals
    that overflow 64 bits are null. Works without a fee, publisher or year are excluded.
    """
    source = decode("primary_location", {"source": {"host_organization": str}})[
        "source"
    ]
    is_paid = col("paid.value").isNotNull()
    fee = when(is_paid, col("paid")).otherwise(col("listed"))
    by_publisher = (
        current_works(
            works,
            "publication_year",
            publisher_id=source["host_organization"],
            paid=decode("apc_paid", _FEE_SCHEMA),
            listed=decode("apc_list", _FEE_SCHEMA),
        )
        .withColumns(
            {"fee": fee["value"], "currency": nvl(fee["currency"], lit("unknown"))}
        )
        .dropna(subset=["fee", "publisher_id", "publication_year"])
        .groupBy("publisher_id", "publication_year", "currency")
        .agg(
            count("*").alias("works"),
            count_if(is_paid).alias("paid"),
            _decimal_sum("fee"),
        )
    )
    parents = publishers.select(
        "id", decode("parent_publisher", {"id": str})["id"].alias("parent")
    )
    roots = find_root_ancestors(parents).toDF("publisher_id", "top")
    by_group = (
        by_publisher.join(roots, "publisher_id", "left")
        .withColumn("group_id", coalesce("top", "publisher_id"))
        .groupBy("group_id", "publication_year", "currency")
        .agg(
            F.sum("works").alias("works"),
            F.sum("paid").alias("paid"),
            _decimal_sum("fee"),
        )
    )
    names = publishers.selectExpr("id AS group_id", "display_name AS group_name")
    return by_group.join(names, "group_id", "left").selectExpr(
        "group_id",
        "publication_year",
        "currency",
        "group_name",
        "works AS works_count",
        "paid AS paid_works",
        "try_cast(fee AS bigint) AS total_fees",
    )


def find_root_ancestors(parents: DataFrame) -> DataFrame:
    """Resolve each `id` to its root ancestor `top` by pointer jumping, in O(log n) iterations.

    Ids that have no `parent` or whose chain leads to a cycle are omitted. Each iteration resolves
    at least one id per unresolved acyclic chain, so the loop stops once it makes no progress.
    """
    initial_state = parents.dropna().selectExpr(
        "id", "parent AS top", "false AS settled"
    )
    checkpoint = Checkpoint(initial_state, "chains", open=count_if(~col("settled")))
    prev_unresolved = None
    while checkpoint.measured["open"] not in (0, prev_unresolved):
        prev_unresolved = checkpoint.measured["open"]
        next_hops = checkpoint.rows.toDF("top", "next_top", "next_settled")
        updated = salted_lookup_join(
            checkpoint.rows, next_hops, "top", spread_by="id"
        ).selectExpr(
            "id",
            "coalesce(next_top, top) AS top",
            "coalesce(next_settled, true) AS settled",
        )
        checkpoint = checkpoint.replaced_by(updated)
    return checkpoint.rows.filter("settled").select("id", "top")


def _evidence(
    df: DataFrame,
    funder_col: str,
    award_number_sql: str = "NULL",
    named: bool = False,
    listed: bool = False,
) -> DataFrame:
    return df.filter(col(funder_col).isNotNull()).selectExpr(
        "work_id",
        f"{funder_col} AS funder_id",
        f"string({award_number_sql}) AS number",
        f"{named} AS named",
        f"{listed} AS listed",
    )


def _decimal_sum(col_name: str) -> Column:
    return F.sum(col(col_name).cast("decimal(38)")).alias(col_name)
