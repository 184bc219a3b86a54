SELECT
    *,
    TRY_CAST(primary_topic AS JSON) ->> '$.field.id' AS field_id,
    TRY_CAST(primary_location AS JSON) ->> '$.source.id' AS source_id
FROM works
QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_date DESC) = 1
