"""Tests that approximate aggregations stay within their error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from shelfmark.operators.estimates import column_cardinality, frequent_words
from shelfmark.plans import estimates
from tests.plain.tables import field, pick, tables_in, team
from tests.plain.values import (
    reconstruct_abstract,
    group_by_key,
    distinct_non_null,
    words,
)
from tests.support import collect_sorted_rows


@pytest.fixture(params=["sf0.1", "awkward"])
def tables(request, sample_data, awkward):
    return (
        awkward
        if request.param == "awkward"
        else tables_in(sample_data / request.param)
    )


def assert_close_counts(estimated, exact):
    assert estimated == pytest.approx(exact, rel=0.05, abs=2)


def test_field_cardinality(spark, tables):
    rows = estimates.approx_field_cardinality(spark, tables.data_dir).collect()
    assert len(rows) == 32
    for name, non_null_count, distinct_estimate in rows:
        values = [work[name] for work in tables.works if work[name] is not None]
        assert (non_null_count, bool(distinct_estimate)) == (len(values), bool(values))
        assert_close_counts(distinct_estimate, len(set(values)))


def test_cardinality_ignores_duplicates_and_row_order(spark):
    unique_df = spark.range(200_000).coalesce(1)
    duplicated_df = unique_df.union(unique_df).repartition(5)
    first, second = (
        column_cardinality(df, ["id"]).first() for df in (unique_df, duplicated_df)
    )
    assert first.distinct_estimate == second.distinct_estimate
    assert_close_counts(first.distinct_estimate, 200_000)


def test_country_authors(spark, tables):
    authors = group_by_key(
        ((country, year), authorship["author"]["id"].text)
        for work in tables.current.values()
        for authorship in team(work)
        for country in distinct_non_null(code.text for code in authorship["countries"])
        for year in (work["publication_year"], None)
        if None not in (work["publication_year"], authorship["author"]["id"].text)
    )
    rows = estimates.approx_country_authors(spark, tables.data_dir).collect()
    exact = {key: len(set(ids)) for key, ids in authors.items()}
    assert_close_counts({row[:2]: row.author_estimate for row in rows}, exact)


def test_citation_quantiles(spark, tables):
    pairs = (
        pick(work, "publication_year cited_by_count")
        for work in tables.current.values()
    )
    by_year = group_by_key(pair for pair in pairs if None not in pair)
    rows = estimates.approx_citation_quantiles(spark, tables.data_dir).collect()
    assert {row[0]: row.works_count for row in rows} == {
        y: len(v) for y, v in by_year.items()
    }
    for year, num_works, *quantile_estimates in rows:
        counts = sorted(by_year[year])
        tolerance = 0.002 * num_works + 1
        for quantile, estimate in zip((0.5, 0.9, 0.99), quantile_estimates):
            min_rank = bisect_left(counts, estimate) + 1
            max_rank = bisect_right(counts, estimate)
            assert min_rank <= max_rank
            assert min_rank - tolerance <= quantile * num_works <= max_rank + tolerance


def test_frequent_words(spark, tables):
    words_by_field = group_by_key(
        (field(work), word)
        for work in tables.current.values()
        if field(work) is not None
        for word in words(reconstruct_abstract(work["abstract_inverted_index"]))
    )
    rows = estimates.approx_frequent_words(spark, tables.data_dir).collect()
    rows_by_field = group_by_key((row.field_id, row) for row in rows)
    assert rows_by_field.keys() == words_by_field.keys()
    for field_id, field_rows in rows_by_field.items():
        counts, total = Counter(words_by_field[field_id]), len(words_by_field[field_id])
        assert {w for w, n in counts.items() if n >= 0.002 * total} <= {
            row.word for row in field_rows
        }
        for _, word, estimate, total_words in field_rows:
            assert total_words == total
            assert abs(estimate - counts[word]) <= 0.001 * total <= counts[word]


def test_frequent_words_when_vocabulary_exceeds_sketch_capacity(spark):
    word_expr = "CASE WHEN id % 500 = 0 THEN 'often' WHEN id % 1100 = 1 THEN 'seldom' ELSE 'w' || id END"
    works_df = spark.range(300_000).selectExpr(
        "id",
        "'' AS updated_date",
        """'{"field":{"id":"f"}}' AS primary_topic""",
        f"to_json(map({word_expr}, array(0))) AS abstract_inverted_index",
    )
    ((_, word, estimate, total),) = collect_sorted_rows(frequent_words(works_df))
    assert (word, total) == ("often", 300_000)
    assert abs(estimate - 600) <= 300
