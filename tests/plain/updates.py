"""Expected rows after compacting the works table and upserting a snapshot into it."""

from itertools import groupby
from types import SimpleNamespace

from tests.plain import derived
from tests.plain.tables import pick
from tests.plain.values import Json, group_by_key

_OUTPUT_COLUMNS = "updated_date doi title publication_year cited_by_count"


def _merge_works(tables):
    incoming = tables.latest("works")
    for work_id in tables.current.keys() | incoming.keys():
        old = tables.current.get(work_id)
        new = incoming.get(work_id)
        if not old or not new:
            yield ("untouched", old) if old else ("inserted", new)
        else:
            yield (
                ("stale", old)
                if new["updated_date"] < old["updated_date"]
                else ("updated", new)
            )


def works_compact(tables):
    for work_id, dates in group_by_key(
        pick(work, "id updated_date") for work in tables.works
    ).items():
        yield work_id, *pick(tables.current[work_id], _OUTPUT_COLUMNS), len(
            set(dates)
        ), len(dates) - 1


def works_upsert(tables):
    for action, work in _merge_works(tables):
        yield work["id"], action, *pick(work, f"{_OUTPUT_COLUMNS} fwci is_retracted")


def references_refresh(tables):
    return derived.work_referenced_works(
        SimpleNamespace(works=[w for _, w in _merge_works(tables)])
    )


def snapshot_changes(tables):
    def get_tracked_values(work):
        columns = "doi title publication_year type cited_by_count referenced_works_count is_retracted"
        status = Json.of(work["open_access"])["oa_status"].text
        return {name: Json(work[name]).text for name in columns.split()} | {
            "oa_status": status
        }

    for action, work in _merge_works(tables):
        if action == "updated":
            old, new = get_tracked_values(
                tables.current[work["id"]]
            ), get_tracked_values(work)
            yield from (
                (work["id"], name, old[name], new[name])
                for name in old
                if old[name] != new[name]
            )


def works_history(tables):
    def get_tracked_values(work):
        values = pick(
            work, "doi title publication_year type cited_by_count is_retracted"
        )
        return *values, Json.of(work["open_access"])["oa_status"].text

    rows = [*tables.works, *(line.row for line in tables.good("works"))]
    by_work = group_by_key(
        (w["id"], (w["updated_date"], get_tracked_values(w))) for w in rows
    )
    by_work.pop(None, None)
    for work_id, versions in by_work.items():
        states = dict(versions)
        start_dates = [
            next(dates) for _, dates in groupby(sorted(states), key=states.get)
        ]
        for version, (start, end) in enumerate(
            zip(start_dates, [*start_dates[1:], None]), start=1
        ):
            yield work_id, start, end, version, *states[start]
