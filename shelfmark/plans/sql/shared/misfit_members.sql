SELECT *, regexp_full_match(text, '-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?') AS is_number
FROM raw_members JOIN field_contracts USING (entity, field_name)
WHERE kind <> 'null' AND CASE field_type
    WHEN 'int' THEN kind <> 'bool' AND (NOT is_number OR TRY_CAST(text AS BIGINT) IS NULL)
    WHEN 'float' THEN NOT is_number
    WHEN 'bool' THEN text NOT IN ('true', 'false', '1', '0')
END
