"""Generate a small synthetic test catalogue with a high rate of data quality issues.

IDs come from small ranges, so duplicates, cycles and ties are common. Any JSON value, at any depth,
may be replaced with one of another type, and any JSON string may be deliberately corrupted.
"""

import json
import re
from datetime import date, datetime, timezone
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

_ARROW_TYPES = {
    "str": pa.string(),
    "json": pa.string(),
    "int": pa.int64(),
    "float": pa.float64(),
    "bool": pa.bool_(),
}
_WORDS = [
    "velmor",
    "Tansik",
    "VELMOR-tansik",
    "tansiks",
    "Éa",
    "ж",
    "語",
    "😀",
    "～",
    "a b",
    '"',
    ":",
    "",
]
_MISTYPED_VALUES = [
    None,
    None,
    7,
    2.5,
    True,
    "7",
    "true",
    "",
    [],
    [None],
    [3],
    {},
    {"id": 1},
    '{"id":"x"}',
]
_JSON_LITERALS = """
    1.0 2.5 3.5 -2.5 1.50 1e3 1E+2 12e-1 -0 0 1 true false "12" "2.5" "1e3" "012" "+1" "1d" "NaN"
    "true" "TRUE" "1" "0" "yes" "" "null" "[1]" "\\u005b1]" "\\u0031" {} [] [[1],[]] [1,"a",null]
    [1,2,3,4,5,"x"] [[[]],{"a":[1]}] 9223372036854775807 9223372036854775808 -9223372036854775808
    123456789012345678901234567890123456789012345 10000000000000000000.0
""".split() + ['[1, "é" ]', '{"b": 1.50, "a": "\\u00e9\\"}"}', '" 1"']
_NON_RECORD_LINES = [
    "",
    " \t",
    "null",
    "12",
    '"text"',
    "[{}]",
    "<html>",
    "{'id': 1}",
    '{"fwci": NaN}',
    "\f",
]
_RECORD_DATES = [
    "2025-03-02T10:00:00",
    "2026-01-05",
    "2026-04-01",
    "2025-02-30",
    "1899-12-31",
    "2025-3-1",
    "soon",
]
_FOLDER_DATES = [
    date(2025, 3, 4),
    date(2025, 6, 1),
    date(2025, 12, 30),
    date(2026, 1, 6),
    date(2026, 3, 3),
]
_COUNTED_FIELDS = (
    "referenced_works authors topics locations institutions_distinct countries_distinct"
)
_PATHS = """
    a.gz b.GZ manifest x/a.gz x/y/a.gz updated_date=1.gz updated_date=/a.gz Updated_Date=1/a.gz
    updated_date=1/a.gz updated_date=1/b.gz updated_date=1/c.gz.tmp updated_date=1/x/a.gz
    updated_date=10/manifest updated_date=2/a.gz updated_date=1.parquet updated_date=2.parquet
    updated_date=10.parquet updated_date=2.parquet.tmp
""".split()


class _CatalogueGenerator(Random):
    def id(self, prefix, num_ids):
        return f"https://catalog.example/{prefix}{self.randrange(num_ids)}"

    def some(self, factory, max_size):
        return [factory() for _ in range(self.randint(0, max_size))]

    def maybe(self, value):
        return None if self.random() < 0.12 else value

    def text(self):
        return " ".join(self.some(lambda: self.choice(_WORDS), 4))

    def flag(self):
        return self.random() < 0.5

    def year(self):
        return self.choice([2019, 2020, 2021, 2021, 2023, 2024, -5])

    def named(self, prefix, num_ids):
        return {"id": self.id(prefix, num_ids), "display_name": self.text()}

    def strayed(self, value, rate=0.04):
        if self.random() < rate:
            return self.choice(_MISTYPED_VALUES)
        if isinstance(value, list):
            return [self.strayed(item, rate) for item in value]
        if isinstance(value, dict):
            return {
                k: self.strayed(v, rate)
                for k, v in value.items()
                if self.random() > rate
            }
        return value

    def spelled(self, value):
        if self.flag():
            return json.dumps(value)
        return json.dumps(value, separators=(",", ":"), ensure_ascii=False)

    def corrupted(self, text):
        if self.random() > 0.08:
            return text
        suffixes = [" x", text, f",{text}", ',"more":1', "]", "}"]
        variants = [
            f" {text}\t",
            text[:-1],
            text.replace('"', "'"),
            f"[{text}]",
            "",
            "null",
        ]
        return self.choice([text + suffix for suffix in suffixes] + variants)

    def topic(self):
        levels = {
            level: self.named(f"{level}s/1", 2)
            for level in ("subfield", "field", "domain")
        }
        return {**self.named("T", 6), "score": self.choice([0.25, 0.5, 1]), **levels}

    def location(self):
        source = {
            **self.named("S", 4),
            "type": "journal",
            "is_oa": self.flag(),
            "is_core": self.flag(),
        }
        text_fields = {
            key: self.maybe(self.text())
            for key in ("pdf_url", "license", "raw_source_name")
        }
        return {
            "is_oa": self.flag(),
            "is_published": self.flag(),
            **text_fields,
            "source": self.maybe(source),
        }

    def authorship(self):
        def make_institution():
            return {
                **self.named("I", 5),
                "lineage": self.some(lambda: self.id("I", 8), 3),
            }

        return {
            "author_position": self.choice(["first", "First", "last"]),
            "raw_author_name": self.text(),
            "is_corresponding": self.flag(),
            "author": self.named("A", self.choice([8, 400])),
            "countries": self.some(
                lambda: self.choice(["XA", "xa", "XB", "XC", ""]), 3
            ),
            "raw_affiliation_strings": self.some(self.text, 2),
            "institutions": self.some(make_institution, 3),
        }

    def yearly(self):
        def make_year_counts():
            return {
                "year": self.year(),
                "works_count": 2,
                "cited_by_count": self.randint(0, 9),
            }

        return self.some(make_year_counts, 3)

    def index(self):
        def make_position():
            return (
                self.choice([-1, 1.0, 100_001, 2**70])
                if self.random() < 0.03
                else self.randrange(5)
            )

        return {
            word: self.some(make_position, 2)
            for word in self.some(lambda: self.choice(_WORDS), 5)
        }

    def doi(self):
        return self.choice(
            ["doi/%d", "DOI/%d", " doi/%d ", "%d", "%.0s "]
        ) % self.randrange(90)

    def work(self):
        return {
            "id": self.id("W", 110),
            "doi": self.doi(),
            "title": self.text(),
            "type": self.choice(["article", "Article"]),
            "publication_year": self.year(),
            "cited_by_count": self.choice([0, 0, 1, 2, 3, 10, 25, -1]),
            "fwci": self.random(),
            "is_retracted": self.random() < 0.05,
            "is_paratext": self.flag(),
            **{f"{name}_count": self.randrange(4) for name in _COUNTED_FIELDS.split()},
            "ids": {
                "native": self.id("W", 9),
                "doi": self.doi(),
                "mag": self.randrange(300),
            },
            "open_access": {
                "is_oa": self.flag(),
                "oa_status": self.choice(["gold", "unknown", ""]),
            },
            "primary_topic": self.topic(),
            "topics": self.some(self.topic, 3),
            "primary_location": self.location(),
            "locations": self.some(self.location, 3),
            "authorships": self.some(self.authorship, 4),
            "referenced_works": self.some(
                lambda: self.id("W", self.choice([12, 120])), 7
            ),
            "counts_by_year": self.yearly(),
            "abstract_inverted_index": self.index(),
        }

    def record(self, entity):
        def make_affiliation():
            return {"institution": self.named("I", 5), "years": self.some(self.year, 3)}

        date_field = {"updated_date": self.choice(_RECORD_DATES)}
        if entity == "works":
            extra_fields = {
                "embargo_months": self.randrange(3),
                "is_featured": self.flag(),
            }
            return self.work() | {"id": self.id("W", 130)} | date_field | extra_fields
        return date_field | {
            **self.named(entity[0].upper(), 12),
            "works_count": 3,
            "amount": 1.5,
            "country_code": "XA",
            "counts_by_year": self.yearly(),
            "affiliations": self.some(make_affiliation, 2),
            "funder": self.named("F", 3),
            "funded_outputs": self.some(lambda: self.id("W", 130), 4),
        }

    def line(self, entity, dirty):
        if dirty and self.random() < 0.1:
            return self.choice([*_NON_RECORD_LINES, "{}"])
        record = self.record(entity)
        members = [
            (k, self.spelled(self.strayed(v) if dirty else v))
            for k, v in record.items()
        ]
        for _ in range(self.choice([0, 0, 1, 2]) if dirty else 0):
            key = self.choice(
                [*record, "ID", "Display_Name", "odd-key", "a.b", "", "é"]
            )
            members.insert(
                self.randrange(len(members)), (key, self.choice(_JSON_LITERALS))
            )
        text = (
            "{"
            + ", ".join(f"{self.spelled(key)}:{value}" for key, value in members)
            + "}"
        )
        return self.corrupted(text) if dirty else text

    def lines(self, entity, folder_dates, max_lines):
        return [
            {
                "folder_date": folder_date,
                "file_name": file_name,
                "line_no": line_index + 1,
                "line": line,
            }
            for folder_date in folder_dates
            for line_index, file_name, line in self.folder(
                entity, max_lines, dirty=folder_date != _FOLDER_DATES[1]
            )
        ]

    def folder(self, entity, max_lines, dirty):
        for file_name in ("10.gz", "9.gz"):
            for line_index in range(self.randint(1, max_lines)):
                yield line_index, file_name, self.line(entity, dirty)

    def stored_work(self, contract):
        def serialize_field(name, value):
            is_json = contract[name] == "json"
            return (
                self.corrupted(self.spelled(self.strayed(value))) if is_json else value
            )

        work = self.work()
        row = {
            name: self.maybe(serialize_field(name, value))
            for name, value in work.items()
        }
        updated_date = self.choice(
            ["2024-01-09", "2025-03-04", "2025-06-01", "2025-11-04"]
        )
        return row | {"id": work["id"], "updated_date": updated_date}

    def with_money(self, row):
        """Return the work row with funding, APC fees and its source's publisher added."""

        def make_fee():
            return {
                "value": self.maybe(self.randrange(900)),
                "currency": self.maybe(self.text()),
            }

        def make_references(**id_specs):
            return self.some(
                lambda: {key: self.id(*spec) for key, spec in id_specs.items()}, 2
            )

        funding_fields = {
            "apc_paid": make_fee(),
            "apc_list": make_fee(),
            "grants": make_references(funder=("F", 4), award_id=("N", 3)),
            "funders": make_references(id=("F", 4)),
            "awards": make_references(id=("A", 14), funder_id=("F", 4)),
        }
        json_fields = {
            key: self.corrupted(self.spelled(self.strayed(v)))
            for key, v in funding_fields.items()
        }
        location = row["primary_location"]
        replacement = rf'\g<0>host_organization":"{self.id("P", 9)}","'
        return (
            row
            | json_fields
            | {
                "primary_location": location
                and re.sub(r'"source": ?\{"', replacement, location)
            }
        )

    def publisher_lines(self):
        for line_no in range(1, 13):
            parent = self.strayed(self.maybe(self.named("P", 9)))
            line = self.spelled(self.named("P", 8) | {"parent_publisher": parent})
            yield {
                "folder_date": _FOLDER_DATES[0],
                "file_name": "0.gz",
                "line_no": line_no,
                "line": line,
            }


def write_catalogue(output_dir, contracts, seed=0):
    """Write all tables of a catalogue with the given {entity: {field: type}} contracts."""
    generator = _CatalogueGenerator(seed)
    funding_generator = _CatalogueGenerator(seed + 1)

    def write_table(name, rows, schema=None):
        generator.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, schema), f"{output_dir}/{name}.parquet"
        )

    contract_rows = [
        {
            "entity": entity,
            "field_no": field_no,
            "field_name": name,
            "field_type": field_type,
        }
        for entity, contract in contracts.items()
        for field_no, (name, field_type) in enumerate(contract.items(), start=1)
    ]
    write_table("field_contracts", contract_rows)

    versions = (
        funding_generator.with_money(generator.stored_work(contracts["works"]))
        for _ in range(170)
    )
    works = list({(row["id"], row["updated_date"]): row for row in versions}.values())
    schema = pa.schema(
        {
            name: _ARROW_TYPES[field_type]
            for name, field_type in contracts["works"].items()
        }
    )
    write_table("works", works + works[:20] + works[:1] * 60, schema)

    non_record_lines = [
        {
            "folder_date": date(2025, 4, 1),
            "file_name": "0.gz",
            "line_no": 1,
            "line": "null",
        }
    ]
    write_table(
        "work_lines", generator.lines("works", _FOLDER_DATES, 50) + non_record_lines
    )
    write_table(
        "author_lines", generator.lines("authors", _FOLDER_DATES, 12) + non_record_lines
    )
    write_table("award_lines", generator.lines("awards", _FOLDER_DATES, 20))
    lookup_lines = {
        "institutions": generator.lines("institutions", _FOLDER_DATES[2:], 6),
        "sources": generator.lines("sources", _FOLDER_DATES[:1], 6),
        "topics": generator.lines("topics", _FOLDER_DATES[:1], 6) + non_record_lines,
        "funders": non_record_lines,
        "publishers": funding_generator.publisher_lines(),
        "uncontracted": generator.lines("uncontracted", _FOLDER_DATES[3:], 4),
    }
    write_table(
        "lookup_lines",
        [{"entity": e, **line} for e, lines in lookup_lines.items() for line in lines],
    )

    field_names = [
        "id",
        "_a1",
        "id",
        "title",
        "title",
        "1a",
        "a b",
        "é",
        "a\n",
        "",
        None,
    ]
    field_types = [
        "str",
        "int",
        "float",
        "bool",
        "json",
        "json",
        "INT",
        " str",
        "",
        None,
    ]
    drafts = [
        {
            "draft_id": draft_id,
            "entity": "works",
            "field_no": field_no,
            "field_name": generator.choice(field_names),
            "field_type": generator.choice(field_types),
        }
        for draft_id in range(40)
        for field_no in range(1, generator.randint(2, 4))
    ]
    write_table("contract_drafts", drafts)

    timestamps = [datetime(2026, 3, day, tzinfo=timezone.utc) for day in (1, 2, 3)]
    files = [
        {
            "root_id": root_id,
            "side": side,
            "rel_path": path,
            "size_bytes": generator.maybe(generator.randrange(3)),
            "modified_at": generator.maybe(generator.choice(timestamps)),
        }
        for root_id in range(80)
        for side in ("input", "output")
        for path in generator.sample(_PATHS, generator.choice([0, 1, 2, 12]))
    ]
    write_table("stored_files", files)
