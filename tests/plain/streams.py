"""Expected final tables of the streaming jobs."""

import re
from datetime import date, timedelta

from tests.plain.tables import pick
from tests.plain.values import reconstruct_abstract, group_by_key


def _parse_updated_date(line):
    text = str(line.record.get("updated_date"))[:10]
    try:
        parsed = date.fromisoformat(text)
    except ValueError:
        return None
    return (
        parsed
        if re.fullmatch(r"\d{4}-\d\d-\d\d", text) and parsed.year >= 1900
        else None
    )


def stream_ingest_works(tables):
    columns = (
        "id doi title publication_year cited_by_count locations_count fwci is_paratext"
    )
    for line in tables.good("works"):
        yield *line.place, *pick(line.typed, columns)


def stream_title_abstracts(tables):
    for work in tables.works:
        yield *pick(work, "id updated_date doi title"), reconstruct_abstract(
            work["abstract_inverted_index"]
        )


def stream_latest_works(tables):
    def recency_key(line):
        updated_date = line.typed["updated_date"]
        return updated_date is not None, updated_date or "", line.place

    for work_id, lines in group_by_key(
        (line.typed["id"], line) for line in tables.good("works")
    ).items():
        if work_id is not None:
            latest = max(lines, key=recency_key)
            values = pick(latest.typed, "title cited_by_count is_retracted")
            yield work_id, latest.typed[
                "updated_date"
            ], latest.folder_date, *values, len(lines)


def stream_undeclared_fields(tables):
    for name, lines in group_by_key(
        (k, line) for line in tables.records("works") for k in line.record
    ).items():
        if name not in tables.contracts["works"]:
            non_null_count = sum(line.record[name] is not None for line in lines)
            yield name, len(lines), non_null_count, lines[0].folder_date, lines[
                -1
            ].folder_date


def stream_update_activity(tables):
    lags_by_week = group_by_key(
        (
            updated_date - timedelta(updated_date.weekday()),
            (line.folder_date - updated_date).days,
        )
        for line in tables.records("works")
        if (updated_date := _parse_updated_date(line))
    )
    for week, lags in lags_by_week.items():
        yield week, len(lags), sum(lag > 0 for lag in lags), max(lags)
