SELECT id, updated_date, doi, title, type, cited_by_count
FROM works
WHERE publication_year = 2024
ORDER BY id, updated_date
LIMIT 10
