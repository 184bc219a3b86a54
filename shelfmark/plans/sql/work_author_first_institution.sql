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
    TRY_CAST(item -> 'countries' AS VARCHAR[]) AS countries,
    item ->> '$.institutions[0].id' AS first_institution_id,
    item ->> '$.institutions[0].display_name' AS first_institution_display_name,
    item ->> '$.institutions[0].ror' AS first_institution_ror,
    item ->> '$.institutions[0].country_code' AS first_institution_country_code,
    item ->> '$.institutions[0].type' AS first_institution_type
FROM works, unnest(TRY_CAST(authorships AS JSON) -> '$[*]') AS entries(item)
