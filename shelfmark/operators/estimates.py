"""Approximate aggregations using mergeable sketches with bounded memory per group."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_union_agg,
    percentile_approx,
    xxhash64,
)

from shelfmark.functions.abstracts import rebuild_abstract
from shelfmark.functions.nested import decode
from shelfmark.functions.words import words
from shelfmark.operators.works import current_works, field_id

# 2^14 registers give distinct counts a standard error of 0.8 percent.
_HLL_LG_CONFIG_K = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 10_000
# Tracking this many words per top-k slot keeps the count error under a quarter of the threshold.
_TRACKED_ITEMS_PER_TOP_WORD = 8


def column_cardinality(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column's exact non-null count and approximate distinct count in one scan."""
    sketch_exprs = (
        f"""struct(
            '{name}' AS field_name,
            count(`{name}`) AS non_null_values,
            hll_sketch_agg(nvl2(`{name}`, xxhash64(`{name}`), NULL), {_HLL_LG_CONFIG_K}) AS sketch)"""
        for name in columns
    )
    return (
        df.selectExpr(f"array({', '.join(sketch_exprs)}) AS columns")
        .selectExpr("inline(columns)")
        .selectExpr(
            "field_name",
            "non_null_values",
            f"{_hll_estimate_sql('sketch')} AS distinct_estimate",
        )
    )


def country_authors(works: DataFrame) -> DataFrame:
    """Estimate distinct authors per country and year, with a per-country rollup (null year)."""
    authorships = decode("authorships", [{"author": {"id": str}, "countries": [str]}])
    yearly_sketches = (
        current_works(works, "publication_year", team=authorships)
        .selectExpr("publication_year", "inline(team)")
        .selectExpr(
            "publication_year", "author.id", "explode(countries) AS country_code"
        )
        .dropna()
        .groupBy("country_code", "publication_year")
        .agg(hll_sketch_agg(xxhash64("id"), _HLL_LG_CONFIG_K).alias("sketch"))
    )
    return (
        yearly_sketches.withColumn(
            "publication_year", expr("explode(array(publication_year, NULL))")
        )
        .groupBy("country_code", "publication_year")
        .agg(hll_union_agg("sketch").alias("sketch"))
        .selectExpr(
            "country_code",
            "publication_year",
            f"{_hll_estimate_sql('sketch')} AS author_estimate",
        )
    )


def citation_quantiles(works: DataFrame) -> DataFrame:
    """Estimate the 50th, 90th and 99th percentiles of citation counts per publication year."""
    percentiles = percentile_approx(
        "cited_by_count", [0.5, 0.9, 0.99], _PERCENTILE_ACCURACY
    )
    return (
        current_works(works, "publication_year", "cited_by_count")
        .dropna()
        .groupBy("publication_year")
        .agg(count("*").alias("works_count"), percentiles.alias("marks"))
        .selectExpr("*", "marks[0] AS p50", "marks[1] AS p90", "marks[2] AS p99")
        .drop("marks")
    )


def frequent_words(works: DataFrame, min_share: float = 0.0015) -> DataFrame:
    """Return words estimated to make up at least `min_share` of each field's abstract tokens."""
    abstract = rebuild_abstract("abstract_inverted_index")
    top_k = int(2 / min_share)
    top_k_sql = f"approx_top_k(word, {top_k}, {top_k * _TRACKED_ITEMS_PER_TOP_WORD})"
    return (
        current_works(works, field_id=field_id(), abstract=abstract)
        .dropna()
        .select("field_id", explode(words("abstract")).alias("word"))
        .groupBy("field_id")
        .agg(expr(f"{top_k_sql} AS leaders"), count("*").alias("total_words"))
        .selectExpr(
            "field_id", "inline(leaders) AS (word, count_estimate)", "total_words"
        )
        .filter(col("count_estimate") >= col("total_words") * min_share)
    )


def _hll_estimate_sql(sketch: str) -> str:
    # Union the sketch with itself to make the estimate independent of insertion order.
    return f"hll_sketch_estimate(hll_union({sketch}, {sketch}))"
