WITH copies AS (
    SELECT id, item, item ->> '$.source.id' AS host, (item ->> 'is_oa') = 'true' AS is_open
    FROM current_works, unnest(TRY_CAST(locations AS JSON) -> '$[*]') AS entries(item)
)
SELECT
    host AS source_id,
    count(DISTINCT id) AS hosted_works,
    count(DISTINCT id) FILTER (is_open) AS open_works,
    count(DISTINCT id) FILTER ((item ->> 'pdf_url') IS NOT NULL) AS pdf_works,
    count(DISTINCT id) FILTER ((item ->> 'license') IS NOT NULL) AS licensed_works,
    count(DISTINCT id) FILTER (is_open AND NOT EXISTS (
        SELECT 1
        FROM copies AS other
        WHERE other.id = copies.id AND other.is_open AND other.host IS DISTINCT FROM copies.host
    )) AS sole_open_works
FROM copies
WHERE host IS NOT NULL
GROUP BY host
