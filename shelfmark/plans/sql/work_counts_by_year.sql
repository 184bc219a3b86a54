WITH listed AS (
    SELECT id, publication_year, TRY_CAST(counts_by_year AS JSON) -> '$[*]' AS items
    FROM works
    WHERE json_type(TRY_CAST(counts_by_year AS JSON)) = 'ARRAY'
)
SELECT
    id AS work_id,
    publication_year,
    TRY_CAST(item -> 'year' AS BIGINT) AS count_year,
    TRY_CAST(item -> 'cited_by_count' AS BIGINT) AS cited_by_count
FROM listed, unnest(IF(len(items) > 0, items, [NULL])) AS entries(item)
