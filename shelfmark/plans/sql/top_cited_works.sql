SELECT
    field_id,
    publication_year,
    CAST(row_number() OVER (
        PARTITION BY field_id, publication_year ORDER BY cited_by_count DESC, id
    ) AS INTEGER) AS place,
    id AS work_id,
    title,
    cited_by_count
FROM current_works
WHERE field_id IS NOT NULL AND publication_year IS NOT NULL AND cited_by_count IS NOT NULL
QUALIFY place <= 5
