WITH grants AS (
    SELECT record ->> '$.funder.id' AS funder_id, record ->> '$.funded_outputs[*]' AS outputs
    FROM latest_records
    WHERE entity = 'awards'
)
SELECT
    funder_id,
    award_count,
    count(output) AS listed_outputs,
    count(id) AS known_outputs,
    CAST(coalesce(sum(cited_by_count), 0) AS BIGINT) AS citations,
    count(*) FILTER ((TRY_CAST(open_access AS JSON) ->> 'is_oa') = 'true') AS open_outputs
FROM (SELECT funder_id, count(*) AS award_count FROM grants GROUP BY funder_id)
LEFT JOIN (SELECT DISTINCT funder_id, unnest(outputs) AS output FROM grants) USING (funder_id)
LEFT JOIN current_works ON id = output
WHERE funder_id IS NOT NULL
GROUP BY funder_id, award_count
