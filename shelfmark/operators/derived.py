"""Flat analysis tables, derived from the JSON columns of the base tables.

All input rows are processed, including duplicates and older versions. The transformations are
stateless and shuffle-free, so they also work on streaming DataFrames.

Tables that explode an array emit no rows for a null or malformed array. An empty array emits one
row of nulls so that the work is retained, unless `keep_empty` is False.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, explode_outer

from shelfmark.functions.abstracts import rebuild_abstract
from shelfmark.functions.nested import Shape, decode
from shelfmark.functions.templates import apply_sql_template


def _string_fields(*names: str) -> dict[str, Shape]:
    return dict.fromkeys(names, str)


def _boolean_fields(*names: str) -> dict[str, Shape]:
    return dict.fromkeys(names, bool)


NATIVE_KEY = "native"
TOPIC_LEVELS = ("subfield", "field", "domain")
TOPIC_SHAPE = {
    **_string_fields("id", "display_name"),
    "score": float,
    **dict.fromkeys(TOPIC_LEVELS, _string_fields("id", "display_name")),
}

_INSTITUTION_SHAPE = _string_fields("id", "display_name", "ror", "country_code", "type")
_AUTHORSHIP_SHAPE = {
    **_string_fields("author_position", "raw_author_name"),
    "author": _string_fields("id", "display_name", "orcid"),
    "is_corresponding": bool,
    "countries": [str],
}
_AUTHOR_COLUMNS = (
    "id AS work_id",
    "doi",
    "publication_year",
    "item.author_position",
    "item.raw_author_name",
    "item.author.id AS author_id",
    "item.author.display_name AS author_display_name",
    "item.author.orcid",
    "item.is_corresponding",
)


def explode_json_array(
    column: Column | str, item_shape: Shape, keep_empty: bool = True
) -> Column:
    """Parse a JSON array and explode it into one row per element."""
    items = decode(column, [item_shape])
    if keep_empty:
        items = apply_sql_template(
            items,
            lambda array_sql: f"IF(size({array_sql}) = 0, array(NULL), {array_sql})",
        )
    return explode(items)


def work_base(works: DataFrame) -> DataFrame:
    """Return one row per work with its scalars, primary topic, open access status and primary source."""
    source_shape = _string_fields(
        "id", "display_name", "type", "issn_l", "host_organization_name"
    )
    parsed_works = works.withColumns(
        {
            "topic": decode("primary_topic", TOPIC_SHAPE),
            "access": decode(
                "open_access", {"is_oa": bool, **_string_fields("oa_status", "oa_url")}
            ),
            "location": decode(
                "primary_location", {"raw_source_name": str, "source": source_shape}
            ),
        }
    )
    return parsed_works.selectExpr(
        "id AS work_id",
        "doi",
        "publication_year",
        "publication_date",
        "language",
        "type",
        "cited_by_count",
        "fwci",
        "referenced_works_count",
        "authors_count",
        "institutions_distinct_count",
        "countries_distinct_count",
        "is_retracted",
        "is_paratext",
        "has_fulltext",
        "topic.id AS primary_topic_id",
        "topic.display_name AS primary_topic_name",
        "topic.score AS primary_topic_score",
        *(
            f"topic.{level}.{field} AS primary_{level}_{suffix}"
            for level in TOPIC_LEVELS
            for field, suffix in (("id", "id"), ("display_name", "name"))
        ),
        "access.*",
        "location.raw_source_name",
        "location.source.id AS source_id",
        "location.source.display_name AS source_name",
        "location.source.type AS source_type",
        "location.source.issn_l",
        "location.source.host_organization_name",
    )


def work_title_abstracts(works: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Return one row per work with its title, plain-text abstract and `carry` passthrough columns."""
    abstract = rebuild_abstract("abstract_inverted_index").alias("abstract")
    return works.select(col("id").alias("work_id"), *carry, "doi", "title", abstract)


def work_ids(works: DataFrame, native_key: str = NATIVE_KEY) -> DataFrame:
    """Return one row per work with its identifiers. `native_key` is the catalogue's key in `ids`."""
    ids = decode("ids", _string_fields(native_key, "doi", "mag", "pmid", "pmcid"))
    return works.withColumn("ids", ids).selectExpr(
        "id AS work_id",
        "doi",
        f"ids.`{native_key}` AS native_id",
        "ids.doi AS ids_doi",
        "ids.mag",
        "ids.pmid",
        "ids.pmcid",
    )


def work_author_affiliations(works: DataFrame, keep_empty: bool = True) -> DataFrame:
    """Return one row per work, author and institution. Authors without institutions keep one row."""
    authorship_shape = {
        **_AUTHORSHIP_SHAPE,
        "raw_affiliation_strings": [str],
        "institutions": [{**_INSTITUTION_SHAPE, "lineage": [str]}],
    }
    authors = works.withColumn(
        "item", explode_json_array("authorships", authorship_shape, keep_empty)
    )
    return authors.withColumn(
        "institution", explode_outer("item.institutions")
    ).selectExpr(
        *_AUTHOR_COLUMNS,
        "array_join(item.countries, ', ') AS countries",
        "array_join(item.raw_affiliation_strings, ' | ') AS raw_affiliation_strings",
        *(
            f"institution.{field} AS institution_{field}"
            for field in _INSTITUTION_SHAPE
        ),
        "array_join(institution.lineage, ', ') AS institution_lineage",
    )


def work_author_first_institution(works: DataFrame) -> DataFrame:
    """Return one row per work and author with the first institution. Drop works without authors."""
    authorship_shape = {**_AUTHORSHIP_SHAPE, "institutions": [_INSTITUTION_SHAPE]}
    return works.withColumn(
        "item", explode_json_array("authorships", authorship_shape, keep_empty=False)
    ).selectExpr(
        *_AUTHOR_COLUMNS,
        "item.countries",
        *(
            f"get(item.institutions, 0).{field} AS first_institution_{field}"
            for field in _INSTITUTION_SHAPE
        ),
    )


def work_topics(works: DataFrame, keep_empty: bool = True) -> DataFrame:
    """Return one row per work and topic, with the topic's subfield, field and domain names."""
    return works.withColumn(
        "item", explode_json_array("topics", TOPIC_SHAPE, keep_empty)
    ).selectExpr(
        "id AS work_id",
        *(
            f"item.{field} AS topic_{field}"
            for field in ("id", "display_name", "score")
        ),
        *(f"item.{level}.display_name AS {level}" for level in TOPIC_LEVELS),
    )


def work_referenced_works(works: DataFrame, keep_empty: bool = True) -> DataFrame:
    """Return one row per work and entry in its reference list."""
    referenced_work_id = explode_json_array("referenced_works", str, keep_empty).alias(
        "referenced_work_id"
    )
    return works.select(
        col("id").alias("work_id"), "publication_year", referenced_work_id
    )


def work_counts_by_year(works: DataFrame, keep_empty: bool = True) -> DataFrame:
    """Return one row per work and year with a recorded citation count."""
    yearly_count = explode_json_array(
        "counts_by_year", {"year": int, "cited_by_count": int}, keep_empty
    )
    return works.withColumn("item", yearly_count).selectExpr(
        "id AS work_id",
        "publication_year",
        "item.year AS count_year",
        "item.cited_by_count",
    )


def work_locations(works: DataFrame, keep_empty: bool = True) -> DataFrame:
    """Return one row per work and hosting location, with access, license and source details."""
    location_fields = {
        **_boolean_fields("is_oa", "is_published", "is_accepted"),
        **_string_fields("landing_page_url", "pdf_url", "license", "license_id"),
        **_string_fields("version", "provenance", "raw_source_name"),
    }
    source_fields = {
        "type": str,
        **_boolean_fields("is_oa", "is_in_doaj", "is_core"),
        **_string_fields("host_organization", "host_organization_name"),
    }
    location_shape = {
        **location_fields,
        "source": {**_string_fields("id", "display_name", "issn_l"), **source_fields},
    }
    return works.withColumn(
        "item", explode_json_array("locations", location_shape, keep_empty)
    ).selectExpr(
        "id AS work_id",
        "publication_year",
        *(f"item.{field}" for field in location_fields),
        "item.source.id AS source_id",
        "item.source.display_name AS source_name",
        "item.source.issn_l",
        *(f"item.source.{field} AS source_{field}" for field in source_fields),
    )


def author_affiliation_years(authors: DataFrame) -> DataFrame:
    """Return one row per author, institution and affiliation year."""
    affiliation_shape = {"institution": {"id": str}, "years": [int]}
    return authors.withColumn(
        "item", explode_json_array("affiliations", affiliation_shape)
    ).selectExpr(
        "id AS author_id",
        "display_name",
        "orcid",
        "item.institution.id AS institution_id",
        "explode_outer(item.years) AS affiliation_year",
    )


def entity_counts_by_year(records: DataFrame) -> DataFrame:
    """Explode (entity, id, counts_by_year) records into one row per yearly count."""
    counts_shape = dict.fromkeys(("year", "works_count", "cited_by_count"), int)
    yearly_counts = records.withColumn(
        "item", explode_json_array("counts_by_year", counts_shape, keep_empty=False)
    )
    return yearly_counts.filter("item IS NOT NULL").selectExpr(
        "entity",
        "id AS entity_id",
        "item.year AS count_year",
        "item.works_count",
        "item.cited_by_count",
    )


# Derived tables built on every load of works.
WORK_TABLES: dict[str, Callable[[DataFrame], DataFrame]] = {
    "work_base": work_base,
    "work_title_abstracts": work_title_abstracts,
    "work_author_affiliations": work_author_affiliations,
    "work_topics": work_topics,
    "work_referenced_works": work_referenced_works,
    "work_counts_by_year": work_counts_by_year,
    "work_locations": work_locations,
    "work_ids": work_ids,
}
