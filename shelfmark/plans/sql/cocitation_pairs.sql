WITH counted AS (
    SELECT *, count(*) OVER (PARTITION BY cited) AS total FROM citation_links
)
SELECT
    a.cited AS work_a,
    b.cited AS work_b,
    count(*) AS cocitations,
    count(*) / sqrt(a.total * b.total) AS similarity
FROM counted AS a JOIN counted AS b ON a.citing = b.citing AND a.cited < b.cited
GROUP BY work_a, work_b, a.total, b.total
HAVING count(*) >= 2
