SELECT entity, id, CAST(folder_date AS VARCHAR) AS updated_date, record
FROM good_records
WHERE id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY entity, id ORDER BY folder_date DESC, file_name DESC, line_no DESC
) = 1
