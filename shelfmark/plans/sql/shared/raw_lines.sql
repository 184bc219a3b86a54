SELECT *, IF(json_type(TRY_CAST(line AS JSON)) = 'OBJECT', TRY_CAST(line AS JSON), NULL) AS record
FROM (
    SELECT 'works' AS entity, * FROM work_lines
    UNION ALL BY NAME SELECT 'authors' AS entity, * FROM author_lines
    UNION ALL BY NAME SELECT 'awards' AS entity, * FROM award_lines
    UNION ALL BY NAME SELECT * FROM lookup_lines
)
