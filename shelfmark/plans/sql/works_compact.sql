SELECT id, updated_date, doi, title, publication_year, cited_by_count, version_count, rows_dropped
FROM current_works JOIN (
    SELECT id, count(DISTINCT updated_date) AS version_count, count(*) - 1 AS rows_dropped
    FROM works
    GROUP BY id
) USING (id)
