"""In-memory representation of a catalogue's tables."""

from dataclasses import dataclass
from datetime import date
from functools import cache, cached_property

import pyarrow.parquet as pq

from tests.plain.values import (
    INVALID_JSON,
    TYPE_MISMATCH,
    Json,
    coerce,
    group_by_key,
    parse_json,
    distinct_non_null,
    extract_raw_fields,
)

_LINE_TABLES = {
    "work_lines": "works",
    "author_lines": "authors",
    "award_lines": "awards",
    "lookup_lines": None,
}


@dataclass(order=True)
class Line:
    entity: str
    folder_date: date
    file_name: str
    line_no: int
    line: str

    def judge(self, contract):
        self.members = extract_raw_fields(self.line)
        self.record = None if self.members is None else parse_json(self.line)
        self.typed = {
            name: coerce((self.members or {}).get(name), dtype)
            for name, dtype in contract.items()
        }
        self.misfit = next(
            (name for name in contract if self.typed[name] is TYPE_MISMATCH), None
        )
        if self.members is not None:
            self.verdict = "misfit" if self.misfit else "good"
        elif self.line.strip(" \t"):
            self.verdict = (
                "invalid_json"
                if parse_json(self.line) is INVALID_JSON
                else "not_object"
            )
        else:
            self.verdict = "blank"
        return self

    @property
    def place(self):
        return self.folder_date, self.file_name, self.line_no

    @property
    def is_bad(self):
        return self.verdict not in ("good", "blank")

    @property
    def row(self):
        """The line as a base table row."""
        return {**self.typed, "updated_date": str(self.folder_date)}


class Tables:
    def __init__(self, data_dir):
        self.data_dir = str(data_dir)

    def rows(self, name):
        return pq.read_table(f"{self.data_dir}/{name}.parquet").to_pylist()

    @cached_property
    def contracts(self):
        contract_rows = sorted(
            self.rows("field_contracts"), key=lambda row: row["field_no"]
        )
        fields_by_entity = group_by_key(
            (row["entity"], (row["field_name"], row["field_type"]))
            for row in contract_rows
        )
        return {entity: dict(pairs) for entity, pairs in fields_by_entity.items()}

    @cached_property
    def all_lines(self):
        lines = (
            Line(**{"entity": entity, **row})
            for name, entity in _LINE_TABLES.items()
            for row in self.rows(name)
        )
        return sorted(line.judge(self.contracts.get(line.entity, {})) for line in lines)

    def lines(self, entity=None):
        return [line for line in self.all_lines if entity in (None, line.entity)]

    def records(self, entity=None):
        return [line for line in self.lines(entity) if line.record is not None]

    def good(self, entity):
        return [line for line in self.lines(entity) if line.verdict == "good"]

    def latest(self, entity):
        return {
            line.typed["id"]: line.row
            for line in self.good(entity)
            if line.typed["id"] is not None
        }

    @cached_property
    def works(self):
        return self.rows("works")

    @cached_property
    def current(self):
        return {
            row["id"]: row
            for row in sorted(self.works, key=lambda row: row["updated_date"])
        }

    @cached_property
    def cites(self):
        def get_valid_references(work):
            references = Json.of(work["referenced_works"]).texts or []
            return {
                cited
                for cited in references
                if cited in self.current and cited != work["id"]
            }

        return {
            work_id: get_valid_references(work)
            for work_id, work in self.current.items()
        }

    @cached_property
    def citers(self):
        cited_by = {work_id: set() for work_id in self.current}
        for citing, references in self.cites.items():
            for cited in references:
                cited_by[cited].add(citing)
        return cited_by


@cache
def tables_in(data_dir):
    return Tables(data_dir)


def pick(row, columns):
    return tuple(row[column] for column in columns.split())


def team(work):
    return Json.of(work["authorships"])


def authors(work):
    return distinct_non_null(
        authorship["author"]["id"].text for authorship in team(work)
    )


def field(work):
    return Json.of(work["primary_topic"])["field"]["id"].text
