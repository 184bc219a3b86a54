WITH per_id AS (
    SELECT
        entity,
        id,
        'https://catalog.example/' || CASE entity
            WHEN 'works' THEN 'W' WHEN 'authors' THEN 'A' WHEN 'institutions' THEN 'I' ELSE ''
        END AS prefix,
        count(*) OVER (PARTITION BY entity, id) AS holders
    FROM good_records
)
SELECT
    entity,
    count(holders) AS records,
    count(holders) - count(id) AS null_ids,
    count(*) FILTER (NOT starts_with(id, prefix)) AS bad_prefix_ids,
    count(DISTINCT id) FILTER (holders > 1) AS repeated_ids,
    null_ids + bad_prefix_ids = 0 AS passed
FROM (SELECT DISTINCT entity FROM raw_lines) LEFT JOIN per_id USING (entity)
GROUP BY entity
