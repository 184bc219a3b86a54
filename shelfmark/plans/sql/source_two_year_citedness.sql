WITH items AS (
    SELECT id, source_id, publication_year + unnest([1, 2]) AS citing_year FROM current_works
),
dated AS (
    SELECT cited AS id, citing, publication_year AS citing_year
    FROM citation_links JOIN current_works ON current_works.id = citing
)
SELECT
    source_id,
    citing_year,
    count(DISTINCT id) AS item_count,
    count(citing) AS citations,
    citations / item_count AS mean_citedness
FROM items LEFT JOIN dated USING (id, citing_year)
WHERE source_id IS NOT NULL AND citing_year IN (SELECT publication_year FROM current_works)
GROUP BY source_id, citing_year
