"""Tests for PII scanning. All addresses and numbers are synthetic or published test values."""

from collections import Counter
from random import Random

from shelfmark.llm.pii import BASE_RECOGNIZERS, personal_data_spans, scan_pii
from shelfmark.llm.queries import personal_data
from tests.llm import plain
from tests.llm.samples import as_multiset, create_documents_df, make_documents
from tests.support import evaluate_column_function, get_physical_plan

CARD = "4111 1111 1111 1111"
IBAN = "GB82 WEST 1234 5698 7654 32"


def base_spans(spark, texts):
    spans_per_text = evaluate_column_function(
        spark, lambda text: personal_data_spans(text, BASE_RECOGNIZERS), texts
    )
    return [
        [(span["kind"], span["start"], span["end"]) for span in spans]
        for spans in spans_per_text
    ]


def test_corpus_pii_matches_reference(spark, data_dir, corpus):
    expected = []
    for document in corpus:
        spans = plain.base_spans(document.text)
        kind_counts, serialized_spans = Counter(s[0] for s in spans), ",".join(
            "%s:%d:%d" % s for s in spans
        )
        counts = (kind_counts[kind] for kind in ("email", "ip", "card", "phone"))
        expected.append(
            (document.doc_id, *counts, plain.digest(serialized_spans), serialized_spans)
        )
    assert as_multiset(personal_data(spark, data_dir)) == as_multiset(expected)


def test_random_fragments_match_reference(spark):
    fragments = [
        *"@.-+ _(1",
        "a@b.c",
        "255",
        "256",
        "0007",
        "1.2.",
        "\U0001f600",
        "é",
        CARD,
        "+49 30",
    ]
    rng = Random(0)
    texts = ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(3000)]
    texts += ["version 1.2.3.4", f"order {CARD}", "a@b.c_d@e.f"]
    assert base_spans(spark, texts) == list(map(plain.base_spans, texts))


def test_validates_checksums_and_scores_by_context(spark):
    cases = {
        f"pay {IBAN} now": [("iban", 0.8)],
        f"IBAN {IBAN.replace(' ', '')}": [("iban", 1.0)],
        f"IBAN {IBAN.replace('82', '83')}": [],
        CARD: [("card", 0.7)],
        f"my Visa is {CARD}": [("card", 1.0)],
        f"{CARD} is the order": [("card", 0.5)],
        f"card{' ' * 50}{CARD}": [("card", 0.7)],
        f"card {CARD[:-1]}2": [],
        "SSN 078-05-1120": [("ssn", 0.5)],
        "part 078-05-1120": [],
        "SSN 000-05-1120": [],
        "routing 011000015": [("routing_number", 0.5)],
        "routing 011000016": [],
        "call (202) 555-0143": [("local_phone", 0.5)],
        "call +1 (202) 555-0143": [("phone", 0.9)],
    }
    spans_per_text = evaluate_column_function(spark, personal_data_spans, list(cases))
    scores = [
        [(span["kind"], span["score"]) for span in spans] for spans in spans_per_text
    ]
    assert dict(zip(cases, scores)) == cases


def test_redacts_overlapping_spans_without_python_udfs_or_shuffles(spark):
    cases = {
        None: None,
        "": "",
        "nothing here": "nothing here",
        "é\U0001f600 a@b.example, 10.0.0.1": "é\U0001f600 [EMAIL], [IP]",
        "x@10.0.0.1.example and on": "[EMAIL] and on",
    }
    scanned_df = scan_pii(create_documents_df(spark, make_documents(cases)))
    assert dict(scanned_df.select("text", "redacted_text").collect()) == cases
    plan = get_physical_plan(scan_pii(spark.range(1).selectExpr("string(id) AS text")))
    assert not any(operator in plan for operator in ("Python", "Arrow", "Exchange"))
    assert scan_pii(create_documents_df(spark, [])).collect() == []


def test_handles_long_repetitive_texts_and_many_spans(spark):
    long_texts = [
        "7" * 500_000 + " @",
        "1-" * 200_000,
        "+1" + " " * 300_000,
        "a@b" + ".c" * 200_000,
    ]
    assert base_spans(spark, long_texts) == [[], [], [], [("email", 0, 400_003)]]
    row = scan_pii(
        create_documents_df(spark, make_documents(["é a@b.example " * 20_000]))
    ).first()
    assert row.redacted_text == "é [EMAIL] " * 20_000


def test_iban_span_excludes_trailing_tokens(spark):
    # Synthetic texts built around the example numbers from the IBAN standard.
    ibans = [
        "BE68 5390 0754 7034",
        "AT611904300234573201",
        "ES91 2100 0418 4502 0005 1332",
    ]
    ibans += ["PL61 1090 1014 0000 0712 1981 2874", "DE89 3704 0044 0532 0130 00"]
    suffixes = ["", " BIC ABCDBEBB", " EUR", " 2024"]
    rows = [
        (f"Pay {iban}{suffix}", f"Pay [IBAN]{suffix}")
        for iban in ibans
        for suffix in suffixes
    ]
    for row in scan_pii(spark.createDataFrame(rows, ["text", "expected"])).collect():
        (span,) = (span for span in row.pii_spans if span.kind == "iban")
        assert f"{row.text[: span.start]}[IBAN]{row.text[span.end :]}" == row.expected
