WITH listed AS (
    SELECT id, doi, publication_year, TRY_CAST(authorships AS JSON) -> '$[*]' AS items
    FROM works
    WHERE json_type(TRY_CAST(authorships AS JSON)) = 'ARRAY'
),
authors AS (
    SELECT * EXCLUDE (items), item -> '$.institutions[*]' AS bodies
    FROM listed, unnest(IF(len(items) > 0, items, [NULL])) AS entries(item)
)
SELECT
    id AS work_id,
    doi,
    publication_year,
    item ->> 'author_position' AS author_position,
    item ->> 'raw_author_name' AS raw_author_name,
    item ->> '$.author.id' AS author_id,
    item ->> '$.author.display_name' AS author_display_name,
    item ->> '$.author.orcid' AS orcid,
    TRY_CAST(item -> 'is_corresponding' AS BOOLEAN) AS is_corresponding,
    array_to_string(
        list_filter(TRY_CAST(item -> 'countries' AS VARCHAR[]), lambda x: x IS NOT NULL), ', '
    ) AS countries,
    array_to_string(
        list_filter(
            TRY_CAST(item -> 'raw_affiliation_strings' AS VARCHAR[]), lambda x: x IS NOT NULL
        ),
        ' | '
    ) AS raw_affiliation_strings,
    body ->> 'id' AS institution_id,
    body ->> 'display_name' AS institution_display_name,
    body ->> 'ror' AS institution_ror,
    body ->> 'country_code' AS institution_country_code,
    body ->> 'type' AS institution_type,
    array_to_string(
        list_filter(TRY_CAST(body -> 'lineage' AS VARCHAR[]), lambda x: x IS NOT NULL), ', '
    ) AS institution_lineage
FROM authors, unnest(IF(len(bodies) > 0, bodies, [NULL])) AS entries(body)
