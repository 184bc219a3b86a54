WITH citers AS (
    SELECT link.cited AS work_id, link.citing, count(shared.cited) > 0 AS shares
    FROM citation_links AS link
    JOIN citation_links AS onward ON onward.citing = link.cited
    LEFT JOIN citation_links AS shared
        ON shared.citing = link.citing AND shared.cited = onward.cited
    GROUP BY ALL
)
SELECT
    work_id,
    count(*) FILTER (NOT shares) AS citers_alone,
    count(*) FILTER (shares) AS citers_with_references,
    (citers_alone - citers_with_references) / count(*) AS disruption
FROM citers
GROUP BY work_id
