"""Fuzz tests comparing Spark with the Python reference on randomly mutated synthetic JSON."""

import json
from datetime import date
from random import Random
from types import SimpleNamespace

from shelfmark.contracts import Contract
from shelfmark.functions.abstracts import rebuild_abstract
from shelfmark.functions.nested import decode
from shelfmark.operators.nested_profile import profile_nested_paths
from shelfmark.operators.records import is_object, parse_lines
from tests.plain.schema import nested_key_profile
from tests.plain.tables import Line
from tests.plain.values import Json, reconstruct_abstract
from tests.support import assert_same_rows, evaluate_column_function, create_text_df

NUM_MUTATIONS = 4000


def generate_mutations(text):
    rng = Random(0)
    tokens = [
        *"[]{}\",:\\' \t-+.0e1ué",
        "",
        "",
        "null",
        "true",
        '"n":',
        "],",
        "},",
        "\\u005b",
    ]
    for _ in range(NUM_MUTATIONS):
        mutated = text
        for _ in range(rng.randint(1, 3)):
            offset = rng.randrange(len(mutated) + 1)
            mutated = (
                mutated[:offset]
                + rng.choice(tokens)
                + mutated[offset + rng.randrange(3) :]
            )
        yield mutated


def test_parse_lines_matches_reference(spark):
    types = {"n": "int", "s": "str", "j": "json", "f": "float", "b": "bool"}
    texts = list(
        generate_mutations(
            '{"n":12,"s":"a","x":{"n":["y",1]},"j":[1,{"k":"v"}],"f":2.5,"b":1}'
        )
    )
    texts += generate_mutations('{"n":1,"s":10,"j":"[]"}')
    lines_df = create_text_df(spark, texts, "line").withColumn("is_object", is_object())

    def normalize_record(record):
        return [
            json.loads(record[name] or "null") if name == "j" else record[name]
            for name in types
        ]

    for row in parse_lines(lines_df, Contract.of("things", **types)).collect():
        expected = Line("things", date.min, "0.gz", 1, row.line).judge(types)
        assert (row.verdict, row.misfit_field) == (
            expected.verdict,
            expected.misfit,
        ), row.line
        assert row.is_object == (expected.record is not None), row.line
        if row.verdict == "good":
            assert normalize_record(row.record) == normalize_record(
                expected.typed
            ), row.line


def test_decode_matches_reference(spark):
    def decode_item(item):
        years = [year.integer for year in item["y"]] if item["y"].is_list else None
        return (
            {"y": years, "b": item["b"].flag, "n": item["n"].number}
            if item.is_object
            else None
        )

    texts = list(
        generate_mutations('[{"y":[1,20],"b":true,"n":1.5},{"x":{"n":1},"n":2}]')
    )
    actual = evaluate_column_function(
        spark, lambda text: decode(text, [{"y": [int], "b": bool, "n": float}]), texts
    )
    for text, items in zip(texts, actual):
        value = Json.of(text)
        assert items == (list(map(decode_item, value)) if value.is_list else None), text


def test_rebuild_abstract_matches_reference(spark):
    texts = list(generate_mutations('{"a":[0,12],"n":[1],"e":[2,1],"":[]}'))
    for text, actual in zip(
        texts, evaluate_column_function(spark, rebuild_abstract, texts)
    ):
        assert actual == reconstruct_abstract(text), text


def test_profile_nested_paths_matches_reference(spark):
    texts = list(
        generate_mutations(
            r'[{"k1":-10,"\"2:":"é\\"},{"k1" : 0.5e-3},["x",1E2],["",2E0],true]'
        )
    )
    texts += generate_mutations(
        '{"a":[[1,2],[3,4],[5]],"n":{"b":"7"},"n":[{"b":null},{"b":null}]}'
    )
    texts += [*generate_mutations("-10.5"), *generate_mutations('"a:1"')]
    tables = SimpleNamespace(
        contracts={"works": {"c": "json", "abstract_inverted_index": "json"}},
        works=[{"c": text} for text in texts],
    )
    result_df = profile_nested_paths(create_text_df(spark, texts, "c"), ["c"])
    assert_same_rows(result_df.collect(), nested_key_profile(tables))
