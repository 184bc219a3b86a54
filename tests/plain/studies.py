"""Expected rows of the tables that join works with other entities."""

from collections import defaultdict

from tests.plain.tables import authors, field, team
from tests.plain.values import Json, group_by_key, distinct_non_null


def _get_institution_ids(work):
    return distinct_non_null(
        inst["id"].text for item in team(work) for inst in item["institutions"]
    )


def _lookup_values(records, ids, name):
    return distinct_non_null(records[key][name] for key in ids if key in records)


def paper_analysis_table(tables):
    authors_by_id, institutions, sources = map(
        tables.latest, ("authors", "institutions", "sources")
    )
    years = {
        work_id: work["publication_year"] for work_id, work in tables.current.items()
    }

    def get_year_gaps(pairs):
        return [
            years[a] - years[b] for a, b in pairs if None not in (years[a], years[b])
        ]

    for work_id, work in tables.current.items():
        source_id = Json.of(work["primary_location"])["source"]["id"].text
        reference_ages = get_year_gaps(
            (work_id, cited) for cited in tables.cites[work_id]
        )
        yield (
            work_id,
            years[work_id],
            field(work),
            Json.of(work["open_access"])["oa_status"].text,
            source_id,
            sources.get(source_id, {}).get("cited_by_count"),
            len(authors(work)),
            max(
                _lookup_values(authors_by_id, authors(work), "cited_by_count"),
                default=None,
            ),
            sorted(
                _lookup_values(institutions, _get_institution_ids(work), "country_code")
            ),
            sum(reference_ages) / len(reference_ages) if reference_ages else None,
            sum(
                0 <= gap <= 2
                for gap in get_year_gaps(
                    (citing, work_id) for citing in tables.citers[work_id]
                )
            ),
        )


def work_funding(tables):
    awards = tables.latest("awards")
    funders = tables.latest("funders")
    from_works = set()
    from_awards = set()
    award_ids = defaultdict(set)

    def link_award(work_id, award):
        link = work_id, Json.of(award["funder"])["id"].text
        award_ids[link].add(award["funder_award_id"])
        return link

    for award in awards.values():
        outputs = Json.of(award["funded_outputs"]).texts or []
        from_awards |= {
            link_award(work_id, award)
            for work_id in outputs
            if work_id in tables.current
        }
    for work_id, work in tables.current.items():
        for column, funder_key in (
            ("grants", "funder"),
            ("funders", "id"),
            ("awards", "funder_id"),
        ):
            from_works |= {
                (work_id, item[funder_key].text) for item in Json.of(work[column])
            }
        for grant in Json.of(work["grants"]):
            award_ids[work_id, grant["funder"].text].add(grant["award_id"].text)
        for item in Json.of(work["awards"]):
            if item["id"].text in awards:
                link_award(work_id, awards[item["id"].text])
    for link in from_works | from_awards:
        if link[1] is not None:
            name = funders.get(link[1], {}).get("display_name")
            yield *link, name, link in from_works, link in from_awards, sorted(
                distinct_non_null(award_ids[link])
            )


def publisher_fee_totals(tables):
    publishers = tables.latest("publishers")
    parents = {
        key: Json.of(row["parent_publisher"])["id"].text
        for key, row in publishers.items()
    }

    def find_root(publisher):
        ancestor = publisher
        for _ in range(len(parents) + 1):
            if parents.get(ancestor) is None:
                return ancestor
            ancestor = parents[ancestor]
        return publisher

    def iter_fees():
        for work in tables.current.values():
            is_paid = Json.of(work["apc_paid"])["value"].integer is not None
            fee = Json.of(work["apc_paid" if is_paid else "apc_list"])
            value = fee["value"].integer
            currency = fee["currency"].text
            publisher = Json.of(work["primary_location"])["source"][
                "host_organization"
            ].text
            if None not in (value, publisher, work["publication_year"]):
                currency = "unknown" if currency is None else currency
                yield (find_root(publisher), work["publication_year"], currency), (
                    is_paid,
                    value,
                )

    for key, fees in group_by_key(iter_fees()).items():
        yield *key, publishers.get(key[0], {}).get("display_name"), len(fees), *map(
            sum, zip(*fees)
        )


def study_snapshot_export(tables):
    field_id = "https://catalog.example/fields/11"
    core_ids = {key for key, work in tables.current.items() if field(work) == field_id}
    linked_ids = defaultdict(set)
    for key, work in tables.current.items():
        if key in core_ids or core_ids & (tables.cites[key] | tables.citers[key]):
            role = "core" if key in core_ids else "neighbour"
            yield "works", key, role, work["display_name"], work["updated_date"]
            linked_ids["authors"] |= authors(work)
            linked_ids["institutions"] |= _get_institution_ids(work)
            linked_ids["sources"] |= {
                item["source"]["id"].text for item in Json.of(work["locations"])
            }
            linked_ids["topics"] |= {
                item["id"].text for item in Json.of(work["topics"])
            }
    for entity, ids in linked_ids.items():
        for key, row in tables.latest(entity).items():
            if key in ids:
                yield entity, key, "linked", row["display_name"], row["updated_date"]
