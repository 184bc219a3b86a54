WITH listed AS (
    SELECT id, publication_year, TRY_CAST(locations AS JSON) -> '$[*]' AS items
    FROM works
    WHERE json_type(TRY_CAST(locations AS JSON)) = 'ARRAY'
)
SELECT
    id AS work_id,
    publication_year,
    TRY_CAST(item -> 'is_oa' AS BOOLEAN) AS is_oa,
    TRY_CAST(item -> 'is_published' AS BOOLEAN) AS is_published,
    TRY_CAST(item -> 'is_accepted' AS BOOLEAN) AS is_accepted,
    item ->> 'landing_page_url' AS landing_page_url,
    item ->> 'pdf_url' AS pdf_url,
    item ->> 'license' AS license,
    item ->> 'license_id' AS license_id,
    item ->> 'version' AS version,
    item ->> 'provenance' AS provenance,
    item ->> 'raw_source_name' AS raw_source_name,
    item ->> '$.source.id' AS source_id,
    item ->> '$.source.display_name' AS source_name,
    item ->> '$.source.issn_l' AS issn_l,
    item ->> '$.source.type' AS source_type,
    TRY_CAST(item -> '$.source.is_oa' AS BOOLEAN) AS source_is_oa,
    TRY_CAST(item -> '$.source.is_in_doaj' AS BOOLEAN) AS source_is_in_doaj,
    TRY_CAST(item -> '$.source.is_core' AS BOOLEAN) AS source_is_core,
    item ->> '$.source.host_organization' AS source_host_organization,
    item ->> '$.source.host_organization_name' AS source_host_organization_name
FROM listed, unnest(IF(len(items) > 0, items, [NULL])) AS entries(item)
