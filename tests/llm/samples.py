"""Sample documents and DataFrame test helpers. All texts are synthetic."""

from collections import Counter
from typing import NamedTuple

import pyarrow as pa

# Output and intermediate column names used by the operators.
COLLIDING_COLUMNS = """
    row key rank arc draw size count name value copies shard slot target weight _salt _slice
    fingerprint root verdict score rejected spans found matches licenses sentence operand
""".split()

_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)


class Document(NamedTuple):
    doc_id: int | None
    text: str | None
    lang: str | None = None
    source: str | None = None


EDGE_CASE_DOCUMENTS = [
    Document(-1, None),
    Document(-2, ""),
    Document(-3, " \t\r\n\x0b\x0c"),
    Document(None, "a text that has no id at all", "en", "src0"),
    Document(None, None),
    *[Document(-4, "The very same ROW, which comes three times.", "en", "Ünusual")] * 3,
    Document(-5, "the very same row, which comes three times.", "en", ""),
    Document(-6, "one id with one text", "en"),
    Document(-6, "the same id with quite another text", "en"),
    Document(-7, "ÄÖÜ \U0001f600 \x00 non breaking 日本語"),
    Document(-8, "äöü \U0001f600 \x00 non breaking 日本語"),
    Document(-9, "12345 !!! ---"),
    Document(2**62, "word"),
]


def create_documents_df(spark, documents, partitions=3):
    """Create a documents DataFrame with a sentinel column for each name in COLLIDING_COLUMNS."""
    table = pa.Table.from_pylist(
        [Document(*row)._asdict() for row in documents], _SCHEMA
    )
    sentinel_exprs = [f"'theirs' AS `{name}`" for name in COLLIDING_COLUMNS]
    return (
        spark.createDataFrame(table)
        .repartition(partitions)
        .selectExpr("*", *sentinel_exprs)
    )


def make_documents(texts, start_id=0):
    return [Document(doc_id, text) for doc_id, text in enumerate(texts, start_id)]


def as_multiset(rows):
    """Convert rows or a DataFrame to a multiset for order-independent comparison."""
    return Counter(map(tuple, rows.collect() if hasattr(rows, "collect") else rows))


def collect_documents(df):
    """Collect the documents from a DataFrame, asserting that its sentinel columns are unchanged."""
    assert df.columns == [*Document._fields, *COLLIDING_COLUMNS]
    rows = df.collect()
    assert all(set(row[4:]) == {"theirs"} for row in rows)
    return [Document(*row[:4]) for row in rows]
