"""Reference implementations of the flattened analysis tables."""

from collections import Counter
from itertools import pairwise

from tests.plain.tables import pick, team
from tests.plain.values import Json, reconstruct_abstract, compact, words


def _texts(value, keys):
    return tuple(value[key].text for key in keys.split())


def _flags(value, keys):
    return tuple(value[key].flag for key in keys.split())


def _join_texts(value, separator):
    return (
        separator.join(t for t in value.texts if t is not None)
        if value.is_list
        else None
    )


def _author_row(work, authorship):
    return (
        *pick(work, "id doi publication_year"),
        *_texts(authorship, "author_position raw_author_name"),
        *_texts(authorship["author"], "id display_name orcid"),
        authorship["is_corresponding"].flag,
    )


def work_base(tables):
    for work in tables.works:
        topic, access, location = map(
            Json.of, pick(work, "primary_topic open_access primary_location")
        )
        yield (
            *pick(
                work,
                "id doi publication_year publication_date language type cited_by_count",
            ),
            *pick(
                work,
                "fwci referenced_works_count authors_count institutions_distinct_count",
            ),
            *pick(
                work, "countries_distinct_count is_retracted is_paratext has_fulltext"
            ),
            *_texts(topic, "id display_name"),
            topic["score"].number,
            *_texts(topic["subfield"], "id display_name"),
            *_texts(topic["field"], "id display_name"),
            *_texts(topic["domain"], "id display_name"),
            access["is_oa"].flag,
            *_texts(access, "oa_status oa_url"),
            location["raw_source_name"].text,
            *_texts(
                location["source"], "id display_name type issn_l host_organization_name"
            ),
        )


def work_title_abstracts(tables):
    for work in tables.works:
        yield *pick(work, "id doi title"), reconstruct_abstract(
            work["abstract_inverted_index"]
        )


def work_author_affiliations(tables):
    for work in tables.works:
        for authorship in team(work).rows:
            for institution in list(authorship["institutions"]) or [Json(None)]:
                yield (
                    *_author_row(work, authorship),
                    _join_texts(authorship["countries"], ", "),
                    _join_texts(authorship["raw_affiliation_strings"], " | "),
                    *_texts(institution, "id display_name ror country_code type"),
                    _join_texts(institution["lineage"], ", "),
                )


def work_author_first_institution(tables):
    for work in tables.works:
        for authorship in team(work):
            first_institution = _texts(
                authorship["institutions"].first,
                "id display_name ror country_code type",
            )
            yield *_author_row(work, authorship), authorship[
                "countries"
            ].texts, *first_institution


def work_topics(tables):
    for work in tables.works:
        for topic in Json.of(work["topics"]).rows:
            level_names = (
                topic[level]["display_name"].text
                for level in ("subfield", "field", "domain")
            )
            yield work["id"], *_texts(topic, "id display_name"), topic[
                "score"
            ].number, *level_names


def work_referenced_works(tables):
    for work in tables.works:
        for reference in Json.of(work["referenced_works"]).rows:
            yield work["id"], work["publication_year"], reference.text


def work_counts_by_year(tables):
    for work in tables.works:
        for item in Json.of(work["counts_by_year"]).rows:
            counts = item["year"].integer, item["cited_by_count"].integer
            yield work["id"], work["publication_year"], *counts


def work_locations(tables):
    for work in tables.works:
        for location in Json.of(work["locations"]).rows:
            yield (
                *pick(work, "id publication_year"),
                *_flags(location, "is_oa is_published is_accepted"),
                *_texts(
                    location,
                    "landing_page_url pdf_url license license_id version provenance",
                ),
                location["raw_source_name"].text,
                *_texts(location["source"], "id display_name issn_l type"),
                *_flags(location["source"], "is_oa is_in_doaj is_core"),
                *_texts(location["source"], "host_organization host_organization_name"),
            )


def work_ids(tables):
    for work in tables.works:
        yield work["id"], work["doi"], *_texts(
            Json.of(work["ids"]), "native doi mag pmid pmcid"
        )


def work_cited_by_lists(tables):
    for work_id, citing_ids in tables.citers.items():
        year_counts = Counter(
            tables.current[citing_id]["publication_year"] for citing_id in citing_ids
        )
        del year_counts[None]
        counts = [
            {"year": y, "cited_by_count": year_counts[y]}
            for y in sorted(year_counts, reverse=True)
        ]
        yield work_id, len(citing_ids), sorted(citing_ids), compact(counts)


def author_affiliation_years(tables):
    for line in tables.good("authors"):
        for affiliation in Json.of(line.typed["affiliations"]).rows:
            for year in list(affiliation["years"]) or [Json(None)]:
                author = pick(line.typed, "id display_name orcid")
                yield *author, affiliation["institution"]["id"].text, year.integer


def entity_counts_by_year(tables):
    for entity, contract in tables.contracts.items():
        if entity in ("works", "awards") or "counts_by_year" not in contract:
            continue
        for entity_id, record in tables.latest(entity).items():
            for item in Json.of(record["counts_by_year"]):
                if item.is_object:
                    counts = (
                        item[key].integer
                        for key in ("year", "works_count", "cited_by_count")
                    )
                    yield entity, entity_id, *counts


def abstract_phrase_extract(tables):
    for work in tables.current.values():
        abstract = reconstruct_abstract(work["abstract_inverted_index"])
        match_counts = [
            list(pairwise(words(t))).count(("velmor", "tansik"))
            for t in (work["title"], abstract)
        ]
        if any(match_counts):
            yield *pick(work, "id doi publication_year title"), abstract, *match_counts


def works_preview(tables):
    works_in_year = (work for work in tables.works if work["publication_year"] == 2024)
    for work in sorted(works_in_year, key=lambda work: pick(work, "id updated_date"))[
        :10
    ]:
        yield pick(work, "id updated_date doi title type cited_by_count")
