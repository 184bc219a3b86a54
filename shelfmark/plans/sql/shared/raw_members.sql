SELECT
    entity,
    folder_date,
    file_name,
    line_no,
    member.key AS field_name,
    member.value ->> '$' AS text,
    CASE coalesce(json_type(member.value), 'NULL')
        WHEN 'NULL' THEN 'null'
        WHEN 'BOOLEAN' THEN 'bool'
        WHEN 'VARCHAR' THEN 'str'
        WHEN 'ARRAY' THEN 'list'
        WHEN 'OBJECT' THEN 'dict'
        ELSE IF(regexp_matches(member.value ->> '$', '[.eE]'), 'float', 'int')
    END AS kind
FROM (
    SELECT
        * EXCLUDE (line, record),
        unnest(map_entries(CAST(record AS MAP(VARCHAR, JSON)))) AS member
    FROM raw_lines
)
