SELECT
    entity,
    id AS entity_id,
    TRY_CAST(item -> 'year' AS BIGINT) AS count_year,
    TRY_CAST(item -> 'works_count' AS BIGINT) AS works_count,
    TRY_CAST(item -> 'cited_by_count' AS BIGINT) AS cited_by_count
FROM latest_records, unnest(record -> '$.counts_by_year[*]') AS entries(item)
WHERE json_type(item) = 'OBJECT'
    AND entity NOT IN ('works', 'awards')
    AND entity IN (SELECT entity FROM field_contracts WHERE field_name = 'counts_by_year')
