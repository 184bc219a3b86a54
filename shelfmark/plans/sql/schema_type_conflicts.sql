SELECT
    entity,
    field_name,
    field_type AS declared_type,
    CASE
        WHEN bool_or(kind IN ('list', 'dict')) THEN 'json'
        WHEN bool_and(kind = 'bool') THEN 'bool'
        WHEN bool_and(kind = 'int') THEN 'int'
        WHEN bool_and(kind IN ('int', 'float')) THEN 'float'
        ELSE 'str'
    END AS inferred_type,
    count(kind) AS non_null_values,
    non_null_values > 0 AND field_type <> inferred_type AS is_conflict
FROM field_contracts
LEFT JOIN (SELECT * FROM raw_members WHERE kind <> 'null') USING (entity, field_name)
GROUP BY entity, field_name, field_type
