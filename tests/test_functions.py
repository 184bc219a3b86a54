"""Tests for column functions. The malformed JSON is synthetic test data."""

import json

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import concat, lit, split, transform

from shelfmark.functions.abstracts import rebuild_abstract, register_sql_function
from shelfmark.functions.json_text import members
from shelfmark.functions.nested import decode
from shelfmark.functions.type_labels import example_text, infer_field_type, type_label
from shelfmark.functions.words import count_phrase_matches, words
from shelfmark.operators.nested_profile import profile_nested_paths
from tests.plain import values
from tests.support import evaluate_column_function, create_text_df

SPECIAL_CHAR_TEXT = st.text("a\"\\:,[]{}' é😀\n1", max_size=4)
JSON_VALUES = st.recursive(
    st.none()
    | st.booleans()
    | st.integers()
    | st.floats(-1e30, 1e30)
    | SPECIAL_CHAR_TEXT,
    lambda inner: st.lists(inner, max_size=7)
    | st.dictionaries(SPECIAL_CHAR_TEXT, inner, max_size=3),
    max_leaves=12,
)
batch_settings = settings(
    max_examples=8, deadline=None, derandomize=True, database=None
)


def check(spark, function, expected):
    assert (
        dict(zip(expected, evaluate_column_function(spark, function, list(expected))))
        == expected
    )


def test_rebuild_abstract_orders_words_by_position(spark):
    expected = {
        '{"tide":[1,4],"The":[0],"turns":[2],"the":[3]}': "The tide turns the tide",
        '{"a":[1],"b":[4]}': " a   b",
        '{"a":[0],"b":[0]}': "b",
        '{"b":[0],"a":[0,1]}': "b a",
        '{"😀":[0],"～":[0]}': "😀",
        '{"a":[0],"b":[1],"a":[2]}': " b a",
        '{"a":"void","a":[0]}': "a",
        ' {"caf\\u00e9 ": [0, 0]} ': "café ",
        '{"a":[]}': "",
        '{"a":[100000]}': " " * 100_000 + "a",
    }
    check(spark, rebuild_abstract, expected)


def test_rebuild_abstract_returns_null_for_invalid_indexes(spark):
    positions = [
        "[100001]",
        "[-1]",
        "[1.0]",
        "[1e0]",
        "[null]",
        "[true]",
        '["0"]',
        "0",
        "null",
    ]
    invalid_indexes = [
        None,
        "",
        "null",
        "{}",
        "not json",
        '["a"]',
        '{"a":[0]',
        '{"a":[0]} x',
        "{'a':[0]}",
    ]
    texts = [f'{{"a":[0],"b":{value}}}' for value in positions] + invalid_indexes
    check(spark, rebuild_abstract, dict.fromkeys(texts))


def test_documents_round_trip_through_inverted_index(spark, sample_data):
    documents_df = spark.read.parquet(
        str(sample_data / "sf0.001" / "documents.parquet")
    )
    texts = [row.text for row in documents_df.collect()]
    indexes = (
        values.group_by_key((w, i) for i, w in enumerate(text.split(" ")))
        for text in texts
    )
    assert (
        evaluate_column_function(
            spark, rebuild_abstract, list(map(json.dumps, indexes))
        )
        == texts
    )


def test_rebuild_abstract_supports_column_expressions_and_sql(spark):
    entries_df = create_text_df(spark, ['"b":[1],"a":[0]'], name="entries")
    index = concat(lit("{"), "entries", lit("}"))
    assert entries_df.select(rebuild_abstract(index)).first()[0] == "a b"
    register_sql_function(spark)
    assert (
        entries_df.selectExpr("rebuild_abstract('{' || entries || '}')").first()[0]
        == "a b"
    )


def test_column_names_do_not_collide_with_internal_variables(spark):
    for name in ("entries", "Envelope", "key", "operand"):
        indexes_df = create_text_df(spark, ['{"a":[1],"a":[0]}'], name)
        assert indexes_df.select(rebuild_abstract(name)).first()[0] == "a"


def test_decode_nulls_only_invalid_values(spark):
    expected = {
        '[{"id":"a","years":[1,2],"other":0}]': [{"id": "a", "years": [1, 2]}],
        '[{"id":12},{"id":[1]}]': [
            {"id": "12", "years": None},
            {"id": "[1]", "years": None},
        ],
        '[5,{"years":[1,"2",2.5,true,3],"id":"a"}]': [
            None,
            {"id": "a", "years": [1, None, None, None, 3]},
        ],
        '[{"years":{"id":"inner"},"ID":"a"}]': [{"id": None, "years": None}],
        "[]": [],
        **dict.fromkeys(
            [None, "", "null", '{"id":"a"}', '"[]"', "[] []", "[],[]", "[{'id':1}]"]
        ),
    }
    check(spark, lambda text: decode(text, [{"id": str, "years": [int]}]), expected)


def test_decode_preserves_number_text_and_handles_duplicate_keys_without_config(
    plain_spark,
):
    numbers = [
        "1e3",
        "12345678.0",
        "1.0",
        "1.50",
        "-0",
        "1e400",
        "7" * 1001,
        '{"b":1e3,"a":true}',
    ]
    expected = {
        f'[{{"id":{number},"score":{score}}}]': [{"id": number, "score": parsed_score}]
        for number in numbers
        for score, parsed_score in (("1", 1.0), ('"1"', None))
    }
    duplicate_key_json = '[{"id":"T1","id":"T2","score":"x"},{"id":"T3","score":0.5}]'
    expected[duplicate_key_json] = [
        {"id": "T2", "score": None},
        {"id": "T3", "score": 0.5},
    ]
    check(
        plain_spark, lambda text: decode(text, [{"id": str, "score": float}]), expected
    )


@batch_settings
@given(
    st.lists(
        st.dictionaries(SPECIAL_CHAR_TEXT, JSON_VALUES, max_size=4),
        min_size=15,
        max_size=15,
    )
)
def test_members_preserves_raw_json_with_deeply_nested_sibling(spark, records):
    nested_field = {"deep": json.loads("[" * 20 + json.dumps(records[0]) + "]" * 20)}
    lines = [
        json.dumps(record | nested_field, indent=i % 2 or None)
        for i, record in enumerate(records)
    ]
    actual = [
        {m["key"]: m["json"] for m in entries}
        for entries in evaluate_column_function(spark, members, lines)
    ]
    assert actual == [values.extract_raw_fields(line) for line in lines]


def test_nested_profile_handles_deep_nesting_and_preserves_numeric_types(plain_spark):
    texts = [
        f' {{"a":[1.0,{"9" * 5000},2],"b":"x","b":null}} ',
        "[" * 150 + "]" * 150,
        "[",
        None,
    ]
    actual = profile_nested_paths(
        create_text_df(plain_spark, texts, "c"), ["c"]
    ).collect()
    expected = {("c" + "[]" * depth, "list", 1, 1) for depth in range(150)}
    expected |= {("c", "dict", 1, 1), ("c", "invalid", 1, 1), ("c.b", "null", 1, 1)}
    expected |= {
        ("c.a", "list", 1, 1),
        ("c.a[]", "float", 1, 1),
        ("c.a[]", "int", 2, 1),
    }
    assert set(map(tuple, actual)) == expected


@batch_settings
@given(
    st.lists(
        st.dictionaries(SPECIAL_CHAR_TEXT, JSON_VALUES, max_size=4),
        min_size=15,
        max_size=15,
    )
)
def test_members_preserves_raw_json(spark, records):
    lines = [
        json.dumps(r, indent=i % 2 or None, ensure_ascii=i % 3)
        for i, r in enumerate(records)
    ]
    actual = [
        {m["key"]: m["json"] for m in entries}
        for entries in evaluate_column_function(spark, members, lines)
    ]
    assert actual == [values.extract_raw_fields(line) for line in lines]


def test_members_handles_deeply_nested_and_large_records(spark):
    deep_json = "[" * 200 + "]" * 200
    large_json = json.dumps(['é"' * 50_000] + [{"a": [1]}] * 50_000)
    actual = evaluate_column_function(
        spark, members, [f'{{"a":{deep_json}}}', f'{{"a":{large_json}}}']
    )
    assert actual == [
        [{"key": "a", "json": deep_json}],
        [{"key": "a", "json": large_json}],
    ]
    line = f'{{"huge":{"1" * 1001},"one":1.0,"deep":{deep_json}}}'
    (labels,) = evaluate_column_function(
        spark, lambda text: transform(members(text)["json"], type_label), [line]
    )
    assert labels[:2] == ["int", "float"]


def test_type_labels(spark):
    expected = {
        "null": "null",
        "true": "bool",
        "-42": "int",
        "1" * 50: "int",
        "1.0": "float",
        "1e3": "float",
        '""': "str",
        '{"a":[]}': "dict",
        "[ ]": "list[empty]",
        '[{"a":1}]': "list[dict]",
        '[1,2,3,4,5,"a"]': "list[int]",
        '["a", null]': "list[mixed:null,str]",
        "[[1],[]]": "list[mixed:list[empty],list[int]]",
    }
    check(spark, type_label, expected)


@batch_settings
@given(st.lists(JSON_VALUES, min_size=25, max_size=25))
def test_type_labels_match_reference(spark, batch):
    labels = evaluate_column_function(spark, type_label, list(map(json.dumps, batch)))
    assert labels == list(map(values.label, batch))


def test_infer_field_type(spark):
    expected = {
        "null": "null",
        "int null": "int",
        "int float": "float",
        "int bool": "str",
        "bool": "bool",
        "str list": "json",
    }
    check(spark, lambda types: infer_field_type(split(types, " ")), expected)


def test_example_text_truncates_by_character_count(spark):
    expected = {
        f'"{"😀" * 120}"': "😀" * 120,
        f'"{"é" * 121}"': "é" * 120 + "...",
        "[1]": "[1]",
    }
    check(spark, example_text, expected)


def test_tokenization_and_phrase_matching(spark):
    check(
        spark, words, {"Éa-ЖУК, 語2_x": ["éa", "жук", "語2", "x"], "…": [], None: None}
    )
    expected = {"Red; FOX, red foxes, red\nfox": 2, "fox red": 0, None: 0}
    check(spark, lambda text: count_phrase_matches(text, ["red", "Fox"]), expected)
