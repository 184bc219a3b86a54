WITH listed AS (
    SELECT id, publication_year, TRY_CAST(referenced_works AS JSON) ->> '$[*]' AS items
    FROM works
    WHERE json_type(TRY_CAST(referenced_works AS JSON)) = 'ARRAY'
)
SELECT id AS work_id, publication_year, item AS referenced_work_id
FROM listed, unnest(IF(len(items) > 0, items, [NULL])) AS entries(item)
