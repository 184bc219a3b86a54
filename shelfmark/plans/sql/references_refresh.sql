WITH winners AS (
    SELECT *, listed ->> '$[*]' AS items
    FROM (
        SELECT
            id, updated_date, false AS is_incoming, publication_year,
            TRY_CAST(referenced_works AS JSON) AS listed
        FROM works
        UNION ALL
        SELECT
            id, updated_date, true, TRY_CAST(record -> 'publication_year' AS BIGINT),
            record -> 'referenced_works'
        FROM latest_records
        WHERE entity = 'works'
    )
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_date DESC, is_incoming DESC) = 1
)
SELECT id AS work_id, publication_year, item AS referenced_work_id
FROM winners, unnest(IF(len(items) > 0, items, [NULL])) AS entries(item)
WHERE json_type(listed) = 'ARRAY'
