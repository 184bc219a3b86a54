"""Tests for raw line validation and type coercion. All malformed lines are synthetic."""

import json
from decimal import Decimal

import pytest

from shelfmark.contracts import Contract, Field
from shelfmark.operators.records import parse_lines, parse_mixed_lines
from tests.support import create_text_df

TYPE_MISMATCH = "misfit in value"

COERCION_CASES = {
    "int": {
        "7": 7,
        "1.0": 1,
        "1.6": 2,
        "2.5": 2,
        "-3.5": -4,
        "2.500000000000000000000001": 3,
        "1e3": 1000,
        "1e-999999999": 0,
        '"12"': 12,
        '"1.5"': 2,
        "true": 1,
        "false": 0,
        "9223372036854775807": 2**63 - 1,
        "9007199254740993.0": 2**53 + 1,
        **dict.fromkeys(
            ["9223372036854775808", "1e999999999", '"true"', '"ab"'], TYPE_MISMATCH
        ),
        **dict.fromkeys(['""', '" 1"', '"01"', "{}", "[1]"], TYPE_MISMATCH),
    },
    "float": {
        "3": 3.0,
        '"2.5"': 2.5,
        "1E-2": 0.01,
        **dict.fromkeys(
            ["true", '"NaN"', '"Infinity"', '"1d"', '"n/a"', "[]"], TYPE_MISMATCH
        ),
    },
    "bool": {
        **dict.fromkeys(["true", '"true"', "1", '"1"'], True),
        **dict.fromkeys(["false", '"false"', "0", '"0"'], False),
        **dict.fromkeys(["2", "1.0", '"TRUE"', '"yes"', '""'], TYPE_MISMATCH),
    },
    "str": {
        '" caf\\u00e9\\n"': " café\n",
        '"null"': "null",
        '"[Untitled]"': "[Untitled]",
        **{
            text: text
            for text in ["5", "true", "1.50", "1e3", "-0", '{"b": 1, "a": [ ]}']
        },
    },
    "json": {
        text: text
        for text in ['{"b":1.0,"a":[]}', '"q"', '"[1]"', '"{\\"a\\":1}"', "12"]
    },
}


def parse_and_collect(spark, lines, contract, fields=None):
    return parse_lines(create_text_df(spark, lines, "line"), contract, fields).collect()


@pytest.mark.parametrize("field_type", COERCION_CASES)
def test_values_are_coerced_or_rejected(spark, field_type):
    expected = COERCION_CASES[field_type] | {"null": None}
    lines = [f'{{"value": {text}}}' for text in expected]
    actual = [
        (
            row.record.value
            if row.verdict == "good"
            else f"{row.verdict} in {row.misfit_field}"
        )
        for row in parse_and_collect(
            spark, lines, Contract.of("things", value=field_type)
        )
    ]
    assert dict(zip(expected, actual)) == expected


def test_classifies_valid_and_invalid_lines(spark):
    invalid = [
        '{"n":1',
        "{} x",
        "{}{}",
        "{},{}",
        '{},"n":1',
        "{'n':1}",
        '{"x":NaN}',
        '{"n":1,}',
    ]
    expected = {
        **dict.fromkeys(["{}", ' {"n":1}\t', '{"N":"x"}', '{"n":"x","n":1}'], "good"),
        **dict.fromkeys(["", " \t"], "blank"),
        **dict.fromkeys(["null", "[{}]", "1", '"{}"'], "not_object"),
        **dict.fromkeys(
            [*invalid, '{"x":"a\tb"}', '{"x":["\\q"]}', "\u00a0"], "invalid_json"
        ),
        '{"x":"it\\\'s"}': "invalid_json",
        '{"n":1,"n":"x"}': "misfit",
    }
    rows = parse_and_collect(spark, list(expected), Contract.of("things", n="int"))
    assert {row.line: row.verdict for row in rows} == expected


@pytest.mark.parametrize("depth", [1, 17, 200, 1500])
def test_deeply_nested_sibling_field_does_not_affect_parsing(plain_spark, depth):
    nested_json = "[ " * depth + '{"k":1.50, "k": "],:"}' + "]" * depth
    lines = [
        f'{{"s": 1.50 , "x":{nested_json}, "j" : {nested_json} }}',
        f'{{"x":{nested_json},"b":1.0}}',
        nested_json,
        f'{{"x":{nested_json}]}}',
    ]
    rows = parse_and_collect(
        plain_spark, lines, Contract.of("things", s="str", b="bool", j="json")
    )
    assert [row.verdict for row in rows] == [
        "good",
        "misfit",
        "not_object",
        "invalid_json",
    ]
    assert tuple(rows[0].record) == ("1.50", None, nested_json)


def test_preserves_numbers_beyond_double_range_or_precision(plain_spark):
    digits = "123456789012345678"
    numbers = [f"{digits[:point]}.{digits[point:]}" for point in range(1, len(digits))]
    numbers += [
        f"{digits}1e{exponent}" for exponent in ("100", "+200", "285", "-100", "-340")
    ]
    numbers += [
        "1e400",
        "-2.5E-400",
        "0.1234567890123456789012",
        "1" * 30 + ".5",
        "9" * 1001,
    ]
    lines = [f'{{"j":{{"a":[{number} ]}}}}' for number in numbers] + [
        f'{{"n":{numbers[-1]}}}'
    ]
    *valid_rows, overflow_row = parse_and_collect(
        plain_spark, lines, Contract.of("things", j="json", n="int")
    )
    values = [
        json.loads(row.record.j, parse_float=Decimal)["a"][0] for row in valid_rows
    ]
    assert (values, overflow_row.verdict) == (list(map(Decimal, numbers)), "misfit")


def test_missing_fields_are_null_and_undeclared_fields_are_ignored(spark):
    contract = Contract.of("things", id="str", score="float", tags="json")
    (row,) = parse_and_collect(
        spark, ['{"extra":{"id":"inner"},"Score":1,"id":"a"}'], contract
    )
    assert row.record.asDict() == {"id": "a", "score": None, "tags": None}


def test_unselected_fields_are_still_validated(spark):
    contract = Contract.of("things", id="str", first="int", second="bool")
    (row,) = parse_and_collect(spark, ['{"second":"x","first":"x"}'], contract, ["id"])
    assert (row.verdict, row.misfit_field) == ("misfit", "first")


def test_field_names_do_not_collide_with_parser_columns(spark):
    contract = Contract.of(
        "things", line="int", fault="str", value="json", verdict="bool"
    )
    lines = [
        '{"line":%s,"fault":"a","value":[],"verdict":true}' % text
        for text in ("1", '"1"')
    ]
    records = [tuple(row.record) for row in parse_and_collect(spark, lines, contract)]
    assert records == [(1, "a", "[]", True)] * 2


def test_mixed_lines_are_validated_against_their_entity_contract(spark):
    contracts = [Contract.of("it's", id="int"), Contract.of("b", id="bool")]
    rows = [(entity, '{"id":2}') for entity in ("it's", "b", "unknown")]
    lines_df = spark.createDataFrame(rows, "entity string, line string")
    parsed_rows = parse_mixed_lines(lines_df, contracts, [Field("id", "str")]).collect()
    assert [row.verdict for row in parsed_rows] == ["good", "misfit", "good"]
    assert {row.record.id for row in parsed_rows} == {"2"}
