WITH credits AS (
    SELECT work_id, citation_count, id, bool_or(is_direct) AS is_direct
    FROM (
        SELECT *, unnest(item ->> '$.institutions[*].id') AS id, true AS is_direct
        FROM authorship_items
        UNION ALL
        SELECT *, unnest(item ->> '$.institutions[*].lineage[*]'), false
        FROM authorship_items
    )
    WHERE id IS NOT NULL
    GROUP BY ALL
)
SELECT
    id AS institution_id,
    record ->> 'display_name' AS display_name,
    record ->> 'country_code' AS country_code,
    count(*) FILTER (is_direct) AS direct_works,
    count(*) AS total_works,
    CAST(sum(citation_count) AS BIGINT) AS total_citations
FROM credits LEFT JOIN (SELECT * FROM latest_records WHERE entity = 'institutions') USING (id)
GROUP BY ALL
