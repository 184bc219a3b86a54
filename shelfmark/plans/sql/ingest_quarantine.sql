SELECT
    entity,
    folder_date,
    file_name,
    line_no,
    CASE
        WHEN record IS NOT NULL THEN 'misfit'
        WHEN json_valid(line) THEN 'not_object'
        ELSE 'invalid_json'
    END AS reason,
    field_name,
    line
FROM raw_lines LEFT JOIN (
    SELECT entity, folder_date, file_name, line_no, arg_min(field_name, field_no) AS field_name
    FROM misfit_members
    GROUP BY ALL
) USING (entity, folder_date, file_name, line_no)
WHERE field_name IS NOT NULL OR (record IS NULL AND NOT regexp_full_match(line, '[ \t]*'))
