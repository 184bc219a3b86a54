WITH shares AS (
    SELECT
        publication_year,
        coalesce(TRY_CAST(open_access AS JSON) ->> 'oa_status', 'unknown') AS oa_status,
        count(*) AS works_count,
        count(*) / sum(count(*)) OVER (PARTITION BY publication_year) AS year_share
    FROM current_works
    WHERE publication_year IS NOT NULL
    GROUP BY publication_year, oa_status
)
SELECT
    *,
    year_share - (
        SELECT sum(IF(earlier.oa_status = shares.oa_status, earlier.year_share, 0))
        FROM shares AS earlier
        WHERE earlier.publication_year = shares.publication_year - 1
    ) AS share_change
FROM shares
