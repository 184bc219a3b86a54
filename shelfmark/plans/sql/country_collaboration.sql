WITH placed AS (
    SELECT *, count(*) OVER (PARTITION BY country) AS total
    FROM (
        SELECT DISTINCT work_id, unnest(item ->> '$.countries[*]') AS country
        FROM authorship_items
    )
)
SELECT
    a.country AS country_a,
    b.country AS country_b,
    count(*) AS joint_works,
    count(*) / sqrt(a.total * b.total) AS strength
FROM placed AS a JOIN placed AS b ON a.work_id = b.work_id AND a.country < b.country
GROUP BY country_a, country_b, a.total, b.total
