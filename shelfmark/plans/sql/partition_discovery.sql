WITH inputs AS (
    SELECT *, regexp_extract(rel_path, '^(updated_date=[^/]*)/', 1) AS folder
    FROM stored_files
    WHERE side = 'input'
),
members AS (
    SELECT *, folder AS partition_name, regexp_full_match(rel_path, '[^/]*/[^/]*\.gz') AS is_gz
    FROM inputs
    WHERE folder <> ''
    UNION ALL
    SELECT *, '.', true
    FROM inputs
    WHERE regexp_full_match(rel_path, '[^/]*\.gz')
        AND root_id NOT IN (SELECT root_id FROM inputs WHERE folder <> '')
)
SELECT
    root_id,
    partition_name,
    CAST(row_number() OVER (PARTITION BY root_id ORDER BY partition_name) AS INT) AS partition_no,
    count(*) FILTER (is_gz) AS gz_files,
    CAST(coalesce(sum(size_bytes) FILTER (is_gz), 0) AS BIGINT) AS gz_bytes,
    partition_name = max(partition_name) OVER (PARTITION BY root_id) AS is_newest
FROM members
GROUP BY root_id, partition_name
