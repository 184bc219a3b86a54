WITH totals AS (
    SELECT entity, count(record) AS records FROM raw_lines GROUP BY entity
),
judged AS (
    SELECT entity, field_name, raw_members.kind, field_no IS NOT NULL AS is_misfit
    FROM raw_members
    LEFT JOIN misfit_members USING (entity, folder_date, file_name, line_no, field_name)
)
SELECT
    entity,
    field_name,
    field_type,
    coalesce(records, 0) - count(kind) AS missing_values,
    count(*) FILTER (kind = 'null') AS null_values,
    count(*) FILTER (NOT is_misfit AND is_native) AS native_values,
    count(*) FILTER (NOT is_misfit AND NOT is_native AND kind <> 'null') AS coerced_values,
    count(*) FILTER (is_misfit) AS misfit_values
FROM (
    SELECT *, kind = field_type OR (kind = 'int' AND field_type = 'float') AS is_native
    FROM field_contracts
    LEFT JOIN judged USING (entity, field_name)
    LEFT JOIN totals USING (entity)
)
WHERE field_type <> 'json'
GROUP BY entity, field_name, field_type, records
