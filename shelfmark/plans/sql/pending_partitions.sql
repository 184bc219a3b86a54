WITH inputs AS (
    SELECT *, regexp_extract(rel_path, '^(updated_date=[^/]*)/', 1) AS partition_name
    FROM stored_files
    WHERE side = 'input'
)
SELECT
    i.root_id,
    partition_name,
    IF(count(o.rel_path) > 0, 'done', 'pending') AS state,
    bool_or(o.size_bytes = 0) IS TRUE AS output_is_empty,
    bool_or(
        regexp_full_match(i.rel_path, '[^/]*/[^/]*\.gz') AND i.modified_at > o.modified_at
    ) IS TRUE AS input_is_newer
FROM inputs AS i
LEFT JOIN stored_files AS o
    ON o.root_id = i.root_id AND o.side = 'output' AND o.rel_path = partition_name || '.parquet'
WHERE partition_name <> ''
GROUP BY i.root_id, partition_name
