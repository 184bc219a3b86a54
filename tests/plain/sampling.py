"""Reference implementations of the sampling used for schema profiling."""

from tests.plain.values import group_by_key


def _records_by_partition(tables, entity):
    lines_by_date = group_by_key(
        (line.folder_date, line) for line in tables.lines(entity)
    )
    return [
        [line for line in lines_by_date[date] if line.record is not None]
        for date in sorted(lines_by_date)
    ]


def list_entities(tables):
    return {line.entity for line in tables.lines()}


def sample_latest_partition(tables, entity):
    return [
        line
        for partition in _records_by_partition(tables, entity)[-1:]
        for line in partition[:1000]
    ]


def sample_across_partitions(tables, entity):
    *older, latest = _records_by_partition(tables, entity)
    return [
        line for partition in older[:3] for line in partition[: 500 // len(older[:3])]
    ] + latest[:500]
