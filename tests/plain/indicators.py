"""Reference implementations of the bibliometric indicators."""

from collections import Counter
from itertools import pairwise

from tests.plain.tables import authors, field, pick, team
from tests.plain.values import Json, group_by_key, distinct_non_null


def _citation_count(work):
    return work["cited_by_count"] or 0


def _total_citations(tables, work_ids):
    return sum(_citation_count(tables.current[work_id]) for work_id in work_ids)


def _works_with_year(tables):
    return [
        work for work in tables.current.values() if work["publication_year"] is not None
    ]


def _works_by_author(tables):
    return group_by_key(
        (author, work) for work in tables.current.values() for author in authors(work)
    )


def author_metrics(tables):
    for author, works in _works_by_author(tables).items():
        positions_by_work = [
            [(a["author"]["id"].text, a["author_position"].text) for a in team(w)]
            for w in works
        ]
        years = distinct_non_null(work["publication_year"] for work in works)
        counts = sorted(map(_citation_count, works), reverse=True)
        yield (
            author,
            len(works),
            sum((author, "first") in positions for positions in positions_by_work),
            min(years, default=None),
            max(years, default=None),
            sum(counts),
            sum(count >= rank for rank, count in enumerate(counts, start=1)),
            sum(count >= 10 for count in counts),
        )


def author_self_citations(tables):
    for author, works in _works_by_author(tables).items():
        work_ids = {work["id"] for work in works}
        is_self_cite = [
            citing_id in work_ids
            for work_id in work_ids
            for citing_id in tables.citers[work_id]
        ]
        yield author, len(is_self_cite), sum(is_self_cite), (
            sum(is_self_cite) / len(is_self_cite) if is_self_cite else None
        )


def author_moves(tables):
    affiliations = {
        (
            authorship["author"]["id"].text,
            work["publication_year"],
            authorship["institutions"].first["id"].text,
            work["id"],
        )
        for work in tables.current.values()
        for authorship in team(work)
    }
    for author, history in group_by_key(
        (row[0], row[1:3]) for row in affiliations if None not in row
    ).items():
        primary_by_year = {
            year: max(sorted(set(ids)), key=ids.count)
            for year, ids in group_by_key(history).items()
        }
        for prev_year, year in pairwise(sorted(primary_by_year)):
            if primary_by_year[prev_year] != primary_by_year[year]:
                yield author, year, prev_year, primary_by_year[
                    prev_year
                ], primary_by_year[year]


def institution_output(tables):
    credits = []
    for work in _works_with_year(tables):
        authorships = list(team(work))
        for authorship in authorships:
            institution_ids = distinct_non_null(
                institution["id"].text for institution in authorship["institutions"]
            )
            for institution_id in institution_ids:
                credit = (
                    work["id"],
                    1 / len(authorships) / len(institution_ids),
                    authorship["is_corresponding"].flag,
                )
                credits.append(((institution_id, work["publication_year"]), credit))
    for key, group in group_by_key(credits).items():
        ids, shares, _ = zip(*group)
        yield *key, len(set(ids)), sum(shares), len(
            {work_id for work_id, _, is_corresponding in group if is_corresponding}
        )


def institution_lineage_rollup(tables):
    work_institutions = [
        (work_id, institution)
        for work_id, work in tables.current.items()
        for authorship in team(work)
        for institution in authorship["institutions"]
    ]
    direct_works = group_by_key(
        (institution["id"].text, work_id) for work_id, institution in work_institutions
    )
    lineage_works = group_by_key(
        (ancestor.text, work_id)
        for work_id, institution in work_institutions
        for ancestor in institution["lineage"]
    )
    records = tables.latest("institutions")
    for institution_id in distinct_non_null([*direct_works, *lineage_works]):
        details = (
            pick(records[institution_id], "display_name country_code")
            if institution_id in records
            else (None, None)
        )
        work_ids = {*direct_works[institution_id], *lineage_works[institution_id]}
        yield institution_id, *details, len(set(direct_works[institution_id])), len(
            work_ids
        ), _total_citations(tables, work_ids)


def open_access_trend(tables):
    def get_oa_status(work):
        status = Json.of(work["open_access"])["oa_status"].text
        return "unknown" if status is None else status

    statuses_by_year = dict(
        group_by_key(
            (work["publication_year"], get_oa_status(work))
            for work in _works_with_year(tables)
        )
    )
    for year, statuses in statuses_by_year.items():
        for name, count in Counter(statuses).items():
            share = count / len(statuses)
            prev_statuses = statuses_by_year.get(year - 1)
            yield year, name, count, share, prev_statuses and share - prev_statuses.count(
                name
            ) / len(
                prev_statuses
            )


def source_location_coverage(tables):
    source_flags = []
    for work in tables.current.values():
        locations = group_by_key(
            (loc["source"]["id"].text, loc) for loc in Json.of(work["locations"])
        )
        oa_sources = {
            source
            for source in locations
            if any(loc["is_oa"].flag for loc in locations[source])
        }
        for source in distinct_non_null(locations):
            presence_flags = [
                any(loc[key].text is not None for loc in locations[source])
                for key in ("pdf_url", "license")
            ]
            source_flags.append(
                (
                    source,
                    (
                        True,
                        source in oa_sources,
                        *presence_flags,
                        oa_sources == {source},
                    ),
                )
            )
    for source, flags in group_by_key(source_flags).items():
        yield source, *map(sum, zip(*flags))


def topic_hierarchy_rollup(tables):
    assignments_by_node = group_by_key(
        (
            (level, node["id"].text),
            (work_id, node["display_name"].text, topic["score"].number or 0.0),
        )
        for work_id, work in tables.current.items()
        for topic in Json.of(work["topics"])
        for level, node in [
            ("topic", topic),
            *((k, topic[k]) for k in ("subfield", "field", "domain")),
        ]
    )
    for (level, node_id), assignments in assignments_by_node.items():
        if node_id is not None:
            ids, names, scores = zip(*assignments)
            name = min(distinct_non_null(names), default=None)
            yield level, node_id, name, len(set(ids)), _total_citations(
                tables, set(ids)
            ), sum(scores)


def funder_outputs(tables):
    awards = group_by_key(
        (Json.of(a["funder"])["id"].text, a) for a in tables.latest("awards").values()
    )
    for funder in distinct_non_null(awards):
        output_ids = distinct_non_null(
            item.text for a in awards[funder] for item in Json.of(a["funded_outputs"])
        )
        matched_works = [
            tables.current[work_id]
            for work_id in output_ids
            if work_id in tables.current
        ]
        oa_count = sum(
            bool(Json.of(work["open_access"])["is_oa"].flag) for work in matched_works
        )
        yield funder, len(awards[funder]), len(output_ids), len(matched_works), sum(
            map(_citation_count, matched_works)
        ), oa_count


def top_cited_works(tables):
    works_with_counts = (
        work for work in _works_with_year(tables) if work["cited_by_count"] is not None
    )
    for key, works in group_by_key(
        ((field(w), w["publication_year"]), w) for w in works_with_counts
    ).items():
        ranked = sorted(works, key=lambda work: (-work["cited_by_count"], work["id"]))
        for rank, work in enumerate(ranked[:5] if None not in key else [], start=1):
            yield *key, rank, *pick(work, "id title cited_by_count")


def field_normalized_citations(tables):
    works_with_counts = (
        work for work in tables.current.values() if work["cited_by_count"] is not None
    )
    for key, cohort in group_by_key(
        ((field(w), *pick(w, "publication_year type")), w) for w in works_with_counts
    ).items():
        counts = list(map(_citation_count, cohort))
        mean = sum(counts) / len(counts)
        for work, count in zip(cohort if None not in key else [], counts):
            percentile = sum(other < count for other in counts) / len(counts)
            yield work["id"], key[0], len(counts), mean, (
                count / mean if mean else None
            ), percentile


def citation_age_curve(tables):
    for year, works in group_by_key(
        (work["publication_year"], work) for work in _works_with_year(tables)
    ).items():
        citations_by_age = group_by_key(
            (item["year"].integer - year, (work["id"], item["cited_by_count"].integer))
            for work in works
            for item in Json.of(work["counts_by_year"])
            if None not in (item["year"].integer, item["cited_by_count"].integer)
        )
        running_total = 0
        for age in sorted(citations_by_age):
            ids, counts = zip(*citations_by_age[age])
            running_total += sum(counts)
            yield year, age, sum(counts), len(
                set(ids)
            ), running_total, running_total / len(works)


def field_citation_flows(tables):
    fields = {work_id: field(work) for work_id, work in tables.current.items()}
    flows = (
        (fields[citing], fields[cited])
        for citing in fields
        for cited in tables.cites[citing]
    )
    for source, targets in group_by_key(
        flow for flow in flows if None not in flow
    ).items():
        for target, count in Counter(targets).items():
            yield source, target, count, count / len(targets)


def source_two_year_citedness(tables):
    works_by_source_year = group_by_key(
        (
            (
                Json.of(work["primary_location"])["source"]["id"].text,
                work["publication_year"] + age,
            ),
            work,
        )
        for work in _works_with_year(tables)
        for age in (1, 2)
    )
    years = {work["publication_year"] for work in _works_with_year(tables)}
    for (source, year), works in works_by_source_year.items():
        if source is not None and year in years:
            citing_works = (
                tables.current[citing_id]
                for work in works
                for citing_id in tables.citers[work["id"]]
            )
            count = sum(
                citing_work["publication_year"] == year for citing_work in citing_works
            )
            yield source, year, len(works), count, count / len(works)
