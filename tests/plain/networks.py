"""Reference implementations of the network queries."""

from collections import Counter
from itertools import combinations
from math import sqrt

from tests.plain.graphs import components
from tests.plain.tables import authors, team
from tests.plain.values import Json, group_by_key, distinct_non_null


def _cosine_pairs(item_sets):
    item_counts = Counter(item for items in item_sets for item in items)
    pair_counts = Counter(
        pair for items in item_sets for pair in combinations(sorted(items), 2)
    )
    return (
        (a, b, count, count / sqrt(item_counts[a] * item_counts[b]))
        for (a, b), count in pair_counts.items()
    )


def coauthor_edges(tables):
    work_authors = [
        (sorted(authors(work)), work["publication_year"])
        for work in tables.current.values()
    ]
    works_by_pair = group_by_key(
        (pair, (1 / (len(ids) - 1), year))
        for ids, year in work_authors
        for pair in combinations(ids, 2)
    )
    for pair, works in works_by_pair.items():
        years = distinct_non_null(year for _, year in works)
        weight = sum(share for share, _ in works)
        yield *pair, len(works), weight, min(years, default=None), max(
            years, default=None
        )


def coauthor_components(tables):
    author_sets = [authors(work) for work in tables.current.values()]
    return components(set().union(*author_sets), author_sets)


def country_collaboration(tables):
    authorship_lists = map(team, tables.current.values())
    return _cosine_pairs(
        [
            distinct_non_null(c.text for a in authorships for c in a["countries"])
            for authorships in authorship_lists
        ]
    )


def cocitation_pairs(tables):
    return (row for row in _cosine_pairs(tables.cites.values()) if row[2] >= 2)


def work_disruption(tables):
    for work_id, citing_ids in tables.citers.items():
        if citing_ids and tables.cites[work_id]:
            consolidating = sum(
                bool(tables.cites[citing_id] & tables.cites[work_id])
                for citing_id in citing_ids
            )
            disruptive = len(citing_ids) - consolidating
            yield work_id, disruptive, consolidating, (
                disruptive - consolidating
            ) / len(citing_ids)


def retraction_reach(tables):
    frontier = {
        work_id: work_id
        for work_id, work in tables.current.items()
        if work["is_retracted"]
    }
    visited, distance = set(), 0
    while frontier:
        yield from ((work_id, distance, source) for work_id, source in frontier.items())
        visited.update(frontier)
        candidates = group_by_key(
            (citing_id, frontier[w])
            for w in frontier
            for citing_id in tables.citers[w] - visited
        )
        frontier, distance = {
            citing_id: min(sources) for citing_id, sources in candidates.items()
        }, distance + 1


def identifier_clusters(tables):
    def extract_identifiers(work):
        raw_ids = [
            (id_type, Json.of(work["ids"])[id_type].text)
            for id_type in ("doi", "mag", "pmid", "pmcid")
        ]
        return [
            (id_type, (text or "").strip(" ").lower())
            for id_type, text in [*raw_ids, ("doi", work["doi"])]
        ]

    works_by_identifier = group_by_key(
        (key, w["id"])
        for w in tables.current.values()
        for key in extract_identifiers(w)
        if key[1]
    )
    return components(tables.current, list(works_by_identifier.values()))
