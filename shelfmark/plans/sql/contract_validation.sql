WITH judged AS (
    SELECT
        *,
        regexp_full_match(field_name, '[a-zA-Z_][a-zA-Z0-9_]*') IS NOT TRUE AS bad_name,
        (field_type IN ('str', 'int', 'float', 'bool', 'json')) IS NOT TRUE AS bad_type
    FROM contract_drafts
)
SELECT
    draft_id,
    count(*) AS field_count,
    count(*) FILTER (bad_name) AS bad_names,
    count(*) FILTER (bad_type) AS bad_types,
    bad_names + bad_types = 0 AS is_valid,
    min(field_no) FILTER (bad_name OR bad_type) AS first_fault_no,
    arg_min(IF(bad_name, 'name', 'type'), field_no) FILTER (bad_name OR bad_type) AS first_fault
FROM judged
GROUP BY draft_id
