"""Reference implementations of the data quality checks."""

from collections import Counter

from tests.plain.tables import authors, pick, team
from tests.plain.values import (
    INVALID_JSON,
    Json,
    reconstruct_abstract,
    coerce,
    group_by_key,
    parse_inverted_index,
    parse_json,
    distinct_non_null,
)


def _institution_ids(work):
    return distinct_non_null(
        institution["id"].text
        for authorship in team(work)
        for institution in authorship["institutions"]
    )


def contract_validation(tables):
    for draft_id, rows in group_by_key(
        (r["draft_id"], r) for r in tables.rows("contract_drafts")
    ).items():
        errors = []
        for row in rows:
            name = row["field_name"] or ""
            if not (name.isascii() and name.isidentifier()):
                errors.append((row["field_no"], "name"))
            if row["field_type"] not in ("str", "int", "float", "bool", "json"):
                errors.append((row["field_no"], "type"))
        counts = Counter(error_type for _, error_type in errors)
        first_error = min(errors, default=(None, None))
        yield draft_id, len(rows), counts["name"], counts[
            "type"
        ], not errors, *first_error


def ingest_quarantine(tables):
    for line in tables.lines():
        if line.is_bad:
            yield line.entity, *line.place, line.verdict, line.misfit, line.line


def id_quality_checks(tables):
    for entity in {line.entity for line in tables.lines()}:
        prefix = (
            entity[0].upper() if entity in ("works", "authors", "institutions") else ""
        )
        ids = [coerce(line.members.get("id"), "str") for line in tables.good(entity)]
        non_null_ids = [entity_id for entity_id in ids if entity_id is not None]
        invalid_count = sum(
            not entity_id.startswith(f"https://catalog.example/{prefix}")
            for entity_id in non_null_ids
        )
        duplicate_count = sum(count > 1 for count in Counter(non_null_ids).values())
        yield entity, len(ids), ids.count(
            None
        ), invalid_count, duplicate_count, not invalid_count and None not in ids


def column_fill_rates(tables):
    rows = tables.works + [line.row for line in tables.good("works")]
    for month, works in group_by_key(
        (row["updated_date"][:7], row) for row in rows
    ).items():
        for name in tables.contracts["works"]:
            non_null_count = sum(work[name] is not None for work in works)
            yield month, name, len(works), non_null_count, non_null_count / len(works)


def abstract_index_audit(tables):
    for work_id, work in tables.current.items():
        index_json = work["abstract_inverted_index"]
        words_by_pos = parse_inverted_index(index_json)
        if index_json is None or parse_json(index_json) in (None, {}):
            yield work_id, "absent", None, None, None
        elif words_by_pos is None:
            yield (
                work_id,
                (
                    "invalid_json"
                    if parse_json(index_json) is INVALID_JSON
                    else "wrong_shape"
                ),
                None,
                None,
                None,
            )
        elif words_by_pos and max(words_by_pos) > 100_000:
            yield work_id, "too_long", max(words_by_pos), None, None
        else:
            collisions = sum(len(words) > 1 for words in words_by_pos.values())
            yield work_id, "ok", max(words_by_pos, default=None), max(
                words_by_pos, default=-1
            ) + 1 - len(words_by_pos), collisions


def abstract_coverage(tables):
    grouped_abstracts = group_by_key(
        (
            pick(work, "publication_year language"),
            reconstruct_abstract(work["abstract_inverted_index"]),
        )
        for work in tables.current.values()
    )
    for key, abstracts in grouped_abstracts.items():
        non_null_count = len(abstracts) - abstracts.count(None)
        yield *key, len(abstracts), non_null_count, 100 * non_null_count / len(
            abstracts
        )


def declared_counts_audit(tables):
    for work_id, work in tables.current.items():
        countries = distinct_non_null(
            code.text for authorship in team(work) for code in authorship["countries"]
        )
        checks = [
            ("authors_count", "authorships", None),
            ("referenced_works_count", "referenced_works", None),
            ("locations_count", "locations", None),
            ("topics_count", "topics", None),
            ("institutions_distinct_count", "authorships", _institution_ids(work)),
            ("countries_distinct_count", "authorships", countries),
        ]
        for count_column, array_column, distinct_values in checks:
            items = Json.of(work[array_column])
            actual = len(list(items) if distinct_values is None else distinct_values)
            if items.is_list and work[count_column] not in (None, actual):
                yield work_id, count_column, work[count_column], actual


def citation_count_reconcile(tables):
    for work_id, work in tables.current.items():
        declared = work["cited_by_count"]
        observed = len(tables.citers[work_id])
        yearly_sum = sum(
            item["cited_by_count"].integer or 0
            for item in Json.of(work["counts_by_year"])
        )
        yield work_id, declared, yearly_sum, observed, (
            None if declared is None else declared - observed
        )


def link_integrity(tables):
    foreign_key_extractors = {
        "works": lambda work: (item.text for item in Json.of(work["referenced_works"])),
        "authors": authors,
        "institutions": _institution_ids,
        "sources": lambda work: (
            item["source"]["id"].text for item in Json.of(work["locations"])
        ),
        "topics": lambda work: (item["id"].text for item in Json.of(work["topics"])),
    }
    for entity, extract_keys in foreign_key_extractors.items():
        records = tables.current if entity == "works" else tables.latest(entity)
        foreign_keys = [
            key
            for work in tables.current.values()
            for key in distinct_non_null(extract_keys(work))
        ]
        dangling = [key for key in foreign_keys if key not in records]
        yield entity, len(foreign_keys), len(set(foreign_keys)), len(dangling), len(
            set(dangling)
        )
