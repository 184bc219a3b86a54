WITH gz AS (
    SELECT root_id, size_bytes, len(string_split(rel_path, '/')) - 1 AS depth
    FROM stored_files
    WHERE side = 'input' AND ends_with(rel_path, '.gz')
),
layouts AS (
    SELECT
        root_id,
        CASE
            WHEN bool_or(depth = 1) THEN 'nested' WHEN bool_or(depth = 0) THEN 'flat' ELSE 'none'
        END AS layout
    FROM (SELECT DISTINCT root_id FROM stored_files) LEFT JOIN gz USING (root_id)
    GROUP BY root_id
)
SELECT
    layouts.root_id,
    layout,
    count(depth) AS files,
    CAST(coalesce(sum(size_bytes), 0) AS BIGINT) AS total_bytes
FROM layouts LEFT JOIN gz ON gz.root_id = layouts.root_id AND (layout = 'nested' OR depth = 0)
GROUP BY layouts.root_id, layout
