"""Author name disambiguation by weighted voting over context features.

A context is an attribute of a work, such as an institution or a topic. For each (name, context)
key, the model stores the most frequent author and a reliability score. A new mention is resolved
by a weighted vote over its contexts. Each context needs one lookup, so the cost stays linear
regardless of how many authors share a name; mentions are never compared pairwise.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_union,
    explode,
    expr,
    get,
    inline,
    regexp_replace,
)

from shelfmark.functions.nested import decode
from shelfmark.functions.words import words
from shelfmark.operators.works import current_works, source_id
from shelfmark.sources.scratch import materialize

# Context type -> (SQL expression for its ids, vote weight).
_CONTEXTS = {
    "institution": ("item.institutions.id", 4.0),
    "topic": ("topics.id", 1.5),
    "field": ("topics.field.id", 1.0),
    "source": ("array(source_id)", 1.0),
    "country": ("item.institutions.country_code", 1.0),
    "none": ("array('')", 1.0),
}


def match_names(works: DataFrame, cutoff_year: int) -> DataFrame:
    """Train on works before `cutoff_year` and predict an author for each raw name in later works.

    The prediction is null for a name that no known author has used.
    """
    authorship_shape = {
        "raw_author_name": str,
        "author": {"id": str, "display_name": str},
        "institutions": [{"id": str, "country_code": str}],
    }
    contexts_sql = ", ".join(
        f"transform(array_distinct(array_compact({ids_sql})), id -> "
        f"struct('{context_type}:' || id AS context, {weight}D AS weight))"
        for context_type, (ids_sql, weight) in _CONTEXTS.items()
    )
    parsed_works = current_works(
        works,
        "publication_year",
        team=decode("authorships", [authorship_shape]),
        topics=decode("topics", [{"id": str, "field": {"id": str}}]),
        source_id=source_id(),
    )
    mentions = materialize(
        parsed_works.selectExpr("*", "posexplode(team) AS (place, item)").select(
            "work_id",
            expr("place + 1 AS author_no"),
            expr(f"publication_year < {cutoff_year} AS is_early"),
            expr("item.author.id AS author_id"),
            _name_parts("item.raw_author_name").alias("written"),
            _name_parts("item.author.display_name").alias("registered"),
            expr(f"flatten(array_compact(array({contexts_sql}))) AS contexts"),
        ),
        "mentions",
    )
    author_lookup = materialize(
        _build_author_lookup(mentions.filter("is_early AND author_id IS NOT NULL")),
        "clues",
    )

    mention_keys = ["work_id", "author_no", "actual_author_id"]
    return (
        mentions.filter("NOT is_early AND written IS NOT NULL")
        .withColumnRenamed("author_id", "actual_author_id")
        .select(*mention_keys, _name_lookup_key("written").alias("name"), "contexts")
        .select(*mention_keys, "name", inline("contexts"))
        .join(author_lookup, ["name", "context"], "left")
        .groupBy(*mention_keys, "author_id")
        .agg(expr("sum(CAST(weight * reliability AS DECIMAL(18, 9))) AS votes"))
        .groupBy(*mention_keys)
        .agg(expr("max(struct(votes, author_id)).author_id AS predicted_author_id"))
    )


def _name_parts(name_col: str) -> Column:
    """Tokenize a name into lowercase words, reordering "Family, Given" as "Given Family"."""
    return words(regexp_replace(name_col, r"(?s)\A([^,]*),(.*)", "$2 $1"))


def _name_variants(parts_col: str) -> Column:
    """Return the full name and its short form (initial and family name), each with sorted tokens."""
    short_name_sql = f"array(left({parts_col}[0], 1), element_at({parts_col}, -1))"
    variants_sql = f"transform(array({parts_col}, {short_name_sql}), name -> array_join(sort_array(name), ' '))"
    return expr(f"IF(size({parts_col}) > 0, {variants_sql}, array())")


def _name_lookup_key(parts_col: str) -> Column:
    """Return the short variant if the name starts with an initial, otherwise the full variant."""
    return get(
        _name_variants(parts_col), expr(f"IF(length(get({parts_col}, 0)) = 1, 1, 0)")
    )


def _build_author_lookup(mentions: DataFrame) -> DataFrame:
    """Return the top `author_id` per (name, context), with its smoothed share as `reliability`."""
    name_variants = array_union(_name_variants("written"), _name_variants("registered"))
    return (
        mentions.select("author_id", "contexts", explode(name_variants).alias("name"))
        .selectExpr("author_id", "name", "explode(contexts.context) AS context")
        .groupBy("name", "context", "author_id")
        .count()
        .groupBy("name", "context")
        .agg(
            expr("max(struct(count, author_id)).author_id AS author_id"),
            expr("max(count) / (sum(count) + 1) AS reliability"),
        )
    )
