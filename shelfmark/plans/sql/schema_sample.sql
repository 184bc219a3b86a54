WITH folders AS (
    SELECT
        entity,
        folder_date,
        row_number() OVER (PARTITION BY entity ORDER BY folder_date) AS folder_no,
        count(*) OVER (PARTITION BY entity) AS folder_count
    FROM (SELECT DISTINCT entity, folder_date FROM raw_lines)
)
SELECT entity, folder_date, file_name, line_no, line
FROM raw_lines JOIN folders USING (entity, folder_date)
WHERE record IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY entity, folder_date ORDER BY file_name, line_no) <= CASE
    WHEN folder_no = folder_count THEN 500
    WHEN folder_no <= 3 THEN 500 // least(folder_count - 1, 3)
END
