WITH listed AS (
    SELECT id, TRY_CAST(topics AS JSON) -> '$[*]' AS items
    FROM works
    WHERE json_type(TRY_CAST(topics AS JSON)) = 'ARRAY'
)
SELECT
    id AS work_id,
    item ->> 'id' AS topic_id,
    item ->> 'display_name' AS topic_display_name,
    TRY_CAST(item -> 'score' AS DOUBLE) AS topic_score,
    item ->> '$.subfield.display_name' AS subfield,
    item ->> '$.field.display_name' AS field,
    item ->> '$.domain.display_name' AS domain
FROM listed, unnest(IF(len(items) > 0, items, [NULL])) AS entries(item)
