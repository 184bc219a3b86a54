WITH days AS (
    SELECT
        folder_date,
        TRY_CAST(regexp_extract(record ->> 'updated_date', '^\d{4}-\d\d-\d\d') AS DATE) AS own_day
    FROM raw_lines
    WHERE entity = 'works'
)
SELECT
    CAST(date_trunc('week', own_day) AS DATE) AS week_start,
    count(*) AS records,
    count(*) FILTER (folder_date > own_day) AS late_records,
    CAST(max(folder_date - own_day) AS INTEGER) AS max_lag_days
FROM days
WHERE year(own_day) >= 1900
GROUP BY week_start
