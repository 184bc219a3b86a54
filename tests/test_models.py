"""Tests that evaluate the models on held-out works."""

import json
from collections import Counter
from math import dist, log1p

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shelfmark.models.themes import discover_themes
from shelfmark.plans import models
from tests.plain.tables import authors, field, tables_in, team
from tests.plain.values import reconstruct_abstract, group_by_key, words
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def large(sample_data):
    return tables_in(sample_data / "sf0.1")


def is_before_cutoff_year(work):
    return work["publication_year"] is not None and work["publication_year"] < 2023


def is_recent(work):
    return (work["publication_year"] or 0) >= 2023


def is_held_out(work):
    return work["id"][-1] in "05"


def get_abstract_text(work):
    return reconstruct_abstract(work["abstract_inverted_index"])


def write_tables_with_works(tables, output_dir, works):
    schema = pq.read_schema(f"{tables.data_dir}/works.parquet")
    pq.write_table(
        pa.Table.from_pylist(list(works), schema), output_dir / "works.parquet"
    )
    return str(output_dir)


@pytest.mark.parametrize(("scale", "lead"), [("sf0.01", 0.10), ("sf0.1", 0.40)])
def test_field_model_beats_majority_class_baseline(spark, sample_data, scale, lead):
    tables = tables_in(sample_data / scale)
    train_counts = Counter(
        field(w)
        for w in tables.current.values()
        if is_before_cutoff_year(w) and field(w)
    )
    rows = models.predict_work_field(spark, tables.data_dir).collect()
    eval_rows = [
        row
        for row in rows
        if row.actual_field_id and get_abstract_text(tables.current[row.work_id])
    ]
    model_correct = sum(
        row.actual_field_id == row.predicted_field_id for row in eval_rows
    )
    baseline_correct = sum(
        row.actual_field_id == max(train_counts, key=train_counts.get)
        for row in eval_rows
    )
    assert (model_correct - baseline_correct) / len(eval_rows) >= lead


@pytest.mark.parametrize(("scale", "error_ratio"), [("sf0.01", 1.0), ("sf0.1", 0.95)])
def test_citation_model_beats_mean_baseline(spark, sample_data, scale, error_ratio):
    tables = tables_in(sample_data / scale)
    counts = (
        work["cited_by_count"]
        for work in tables.current.values()
        if not is_held_out(work)
    )
    train_labels = [log1p(count) for count in counts if count is not None]
    _, actual, predicted = zip(
        *models.predict_citations(spark, tables.data_dir).collect()
    )
    baseline = [sum(train_labels) / len(train_labels)] * len(actual)
    assert dist(actual, predicted) < error_ratio * dist(actual, baseline)


def test_most_known_authors_are_matched(spark, large):
    known_authors = {
        author
        for work in large.current.values()
        if is_before_cutoff_year(work)
        for author in authors(work)
    }
    rows = models.match_author_names(spark, large.data_dir).collect()
    is_correct = [
        r.actual_author_id == r.predicted_author_id
        for r in rows
        if r.actual_author_id in known_authors
    ]
    assert sum(is_correct) / len(is_correct) >= 0.8


def test_same_name_authors_are_disambiguated_by_institution(spark, awkward, tmp_path):
    def make_work(year, *people):
        authorships = [
            {
                "raw_author_name": name,
                "author": {"id": author},
                "institutions": [{"id": institution}],
            }
            for name, author, institution in people
        ]
        dates = {"updated_date": "2026-01-01", "publication_year": year}
        return {"id": f"W{year}", "authorships": json.dumps(authorships), **dates}

    # These authors are fictional.
    known_authors = [
        ("Tilo Marsh", "first", "north"),
        ("Tilo Marsh", "second", "south"),
    ]
    name_variants = ["MARSH, Tilo", "Marsh Tilo", "T. K. Marsh", "Marsh T."]
    recent_authors = [
        (name, author, institution)
        for name in name_variants
        for _, author, institution in known_authors
    ]
    works = [
        make_work(2020, *known_authors),
        make_work(2024, *recent_authors, ("Tova Marsh", None, "north")),
    ]
    rows = models.match_author_names(
        spark, write_tables_with_works(awkward, tmp_path, works)
    ).collect()
    assert [row.predicted_author_id for row in rows] == [
        row.actual_author_id for row in rows
    ]
    assert len(rows) == 9


def test_theme_purity_by_research_field_beats_baseline(spark, large):
    rows = models.discover_abstract_themes(spark, large.data_dir).collect()
    pairs = [(row.main_theme, field(large.current[row.work_id])) for row in rows]
    purity = sum(
        max(Counter(fields).values()) for fields in group_by_key(pairs).values()
    ) / len(pairs)
    baseline_purity = max(Counter(field_id for _, field_id in pairs).values()) / len(
        pairs
    )
    assert purity >= 2 * baseline_purity


def test_themes_use_all_words_when_vocabulary_exceeds_model_size(spark):
    # Generate 250 groups of three abstracts, each group with a disjoint 300-word vocabulary.
    entries_expr = "transform(sequence(0, 299), n -> struct('w' || (id DIV 3 * 300 + n), array(n)))"
    index_expr = f"to_json(map_from_entries({entries_expr})) AS abstract_inverted_index"
    works_df = spark.range(750).selectExpr(
        "string(id) AS id", "'' AS updated_date", index_expr
    )
    rows = discover_themes(works_df, max_passes=3).collect()
    assert len(rows) == 750 and all(row.main_theme_words for row in rows)
    assert len({(int(row.work_id) // 3, row.main_theme) for row in rows}) == 250


def test_field_predictions_cover_edge_case_works(spark, awkward):
    works = awkward.current
    train_labels = {
        i: field(w)
        for i, w in works.items()
        if is_before_cutoff_year(w) and field(w) is not None
    }
    rows = models.predict_work_field(spark, awkward.data_dir).collect()
    expected = (
        (work_id, field(works[work_id]))
        for work_id in works.keys() - train_labels.keys()
    )
    assert_same_rows((row[:2] for row in rows), expected)
    assert {row.predicted_field_id for row in rows} <= set(train_labels.values())


def test_theme_distributions_cover_edge_case_abstracts(spark, awkward):
    rows = models.discover_abstract_themes(spark, awkward.data_dir).collect()
    expected = [
        work_id
        for work_id, work in awkward.current.items()
        if words(get_abstract_text(work))
    ]
    assert sorted(row.work_id for row in rows) == sorted(expected)
    assert [sum(row.theme_mix) for row in rows] == pytest.approx([1] * len(rows))


def test_held_out_citations_do_not_leak(spark, awkward, tmp_path):
    def inflate_held_out_citations(work):
        count = work["cited_by_count"]
        return (
            work | {"cited_by_count": count * 50}
            if count and is_held_out(work)
            else work
        )

    inflated_dir = write_tables_with_works(
        awkward, tmp_path, map(inflate_held_out_citations, awkward.works)
    )
    original_rows, inflated_rows = (
        models.predict_citations(spark, data_dir).drop("actual_log_citations").collect()
        for data_dir in (awkward.data_dir, inflated_dir)
    )
    assert original_rows and all(0 <= predicted < 10 for _, predicted in original_rows)
    assert_same_rows(original_rows, inflated_rows)


def test_recent_author_ids_do_not_leak(spark, awkward, tmp_path):
    def mask_recent_authors(work):
        authorships = [
            i.value | {"author": None} if i.is_object else None for i in team(work)
        ]
        return (
            work | {"authorships": json.dumps(authorships)} if is_recent(work) else work
        )

    original_df = models.match_author_names(spark, awkward.data_dir)
    expected = (
        (work["id"], position, authorship["author"]["id"].text)
        for work in filter(is_recent, awkward.current.values())
        for position, authorship in enumerate(team(work), start=1)
        if authorship["raw_author_name"].text is not None
    )
    assert_same_rows(original_df.drop("predicted_author_id").collect(), expected)
    masked_dir = write_tables_with_works(
        awkward, tmp_path, map(mask_recent_authors, awkward.works)
    )
    masked_df = models.match_author_names(spark, masked_dir)
    assert_same_rows(
        *(df.drop("actual_author_id").collect() for df in (original_df, masked_df))
    )


def test_models_handle_empty_training_set(spark, awkward, tmp_path):
    work = {
        "id": "W5",
        "updated_date": "2026-01-01",
        "publication_year": 2025,
        "cited_by_count": 0,
        "authorships": '[{"raw_author_name": "A. Name"}]',
    }
    data_dir = write_tables_with_works(awkward, tmp_path, [work])
    assert models.predict_work_field(spark, data_dir).collect() == [("W5", None, None)]
    assert models.predict_citations(spark, data_dir).collect() == [("W5", 0.0, 0.0)]
    assert models.match_author_names(spark, data_dir).collect() == [
        ("W5", 1, None, None)
    ]
    assert models.discover_abstract_themes(spark, data_dir).collect() == []
