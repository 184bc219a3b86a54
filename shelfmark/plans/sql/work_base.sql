SELECT
    id AS work_id, doi, publication_year, publication_date, language, type, cited_by_count, fwci,
    referenced_works_count, authors_count, institutions_distinct_count, countries_distinct_count,
    is_retracted, is_paratext, has_fulltext,
    topic ->> 'id' AS primary_topic_id,
    topic ->> 'display_name' AS primary_topic_name,
    TRY_CAST(topic -> 'score' AS DOUBLE) AS primary_topic_score,
    topic ->> '$.subfield.id' AS primary_subfield_id,
    topic ->> '$.subfield.display_name' AS primary_subfield_name,
    topic ->> '$.field.id' AS primary_field_id,
    topic ->> '$.field.display_name' AS primary_field_name,
    topic ->> '$.domain.id' AS primary_domain_id,
    topic ->> '$.domain.display_name' AS primary_domain_name,
    TRY_CAST(access -> 'is_oa' AS BOOLEAN) AS is_oa,
    access ->> 'oa_status' AS oa_status,
    access ->> 'oa_url' AS oa_url,
    place ->> 'raw_source_name' AS raw_source_name,
    place ->> '$.source.id' AS source_id,
    place ->> '$.source.display_name' AS source_name,
    place ->> '$.source.type' AS source_type,
    place ->> '$.source.issn_l' AS issn_l,
    place ->> '$.source.host_organization_name' AS host_organization_name
FROM (
    SELECT
        *,
        TRY_CAST(primary_topic AS JSON) AS topic,
        TRY_CAST(open_access AS JSON) AS access,
        TRY_CAST(primary_location AS JSON) AS place
    FROM works
)
