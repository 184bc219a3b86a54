"""Reference implementations of the schema profiling queries."""

from collections import Counter
from itertools import pairwise

from tests.plain.sampling import (
    list_entities,
    sample_latest_partition,
    sample_across_partitions,
)
from tests.plain.values import (
    INVALID_JSON,
    TYPE_MISMATCH,
    group_by_key,
    infer_type,
    kind,
    label,
    parse_json,
)


def schema_sample(tables):
    for entity in list_entities(tables):
        for line in sample_across_partitions(tables, entity):
            yield entity, *line.place, line.line


def schema_coverage(tables):
    for entity in list_entities(tables) | tables.contracts.keys():
        sample = sample_latest_partition(tables, entity)
        observed = {key for line in sample for key in line.record}
        declared = set(tables.contracts.get(entity, ()))
        groups = (
            sample,
            observed,
            declared,
            observed & declared,
            observed - declared,
            declared - observed,
        )
        yield entity, *map(len, groups), 100 * len(observed & declared) / (
            len(observed) or 1
        )


def schema_type_census(tables):
    dates_by_field_type = group_by_key(
        ((line.entity, key, label(value)), line.folder_date)
        for line in tables.records()
        for key, value in line.record.items()
    )
    for key, dates in dates_by_field_type.items():
        yield *key, len(dates), min(dates), max(dates)


def schema_type_conflicts(tables):
    for entity, contract in tables.contracts.items():
        records = [line.record for line in tables.records(entity)]
        for name, declared in contract.items():
            values = [
                record[name] for record in records if record.get(name) is not None
            ]
            inferred = infer_type(values) if values else "str"
            yield (
                entity,
                name,
                declared,
                inferred,
                len(values),
                bool(values) and declared != inferred,
            )


def schema_drift(tables):
    for entity in list_entities(tables):
        schemas = {}
        for date, lines in group_by_key(
            (line.folder_date, line) for line in tables.records(entity)
        ).items():
            values_by_field = group_by_key(
                item for line in lines for item in line.record.items()
            )
            schemas[date] = {
                name: infer_type(values) for name, values in values_by_field.items()
            }
        for prev_date, date in pairwise(sorted(schemas)):
            for name in schemas[prev_date].keys() | schemas[date].keys():
                old_type = schemas[prev_date].get(name)
                new_type = schemas[date].get(name)
                if not old_type or not new_type:
                    yield entity, date, name, prev_date, (
                        "added" if new_type else "removed"
                    ), old_type, new_type
                elif old_type != new_type and "null" not in (old_type, new_type):
                    yield entity, date, name, prev_date, "retyped", old_type, new_type


def coercion_audit(tables):
    def classify_coercion(line, name, declared):
        if name not in line.record:
            return "missing"
        if line.typed[name] is TYPE_MISMATCH:
            return "misfit"
        if line.record[name] is None:
            return "null"
        actual = kind(line.record[name])
        return (
            "native"
            if actual == declared or (actual, declared) == ("int", "float")
            else "coerced"
        )

    for entity, contract in tables.contracts.items():
        records = tables.records(entity)
        for name, declared in contract.items():
            if declared != "json":
                outcomes = Counter(
                    classify_coercion(line, name, declared) for line in records
                )
                counts = (
                    outcomes[key]
                    for key in ("missing", "null", "native", "coerced", "misfit")
                )
                yield entity, name, declared, *counts


def nested_key_profile(tables):
    def walk(path, value):
        yield path, "invalid" if value is INVALID_JSON else kind(value)
        if isinstance(value, dict):
            for key, child in value.items():
                yield from walk(f"{path}.{key}", child)
        if isinstance(value, list):
            for item in value:
                yield from walk(f"{path}[]", item)

    json_columns = [
        name
        for name, declared in tables.contracts["works"].items()
        if declared == "json"
    ]
    json_columns.remove("abstract_inverted_index")
    rows_by_path_type = group_by_key(
        (path_and_type, row_index)
        for row_index, work in enumerate(tables.works)
        for column in json_columns
        if work[column] is not None
        for path_and_type in walk(column, parse_json(work[column]))
    )
    for key, row_indices in rows_by_path_type.items():
        yield *key, len(row_indices), len(set(row_indices))
