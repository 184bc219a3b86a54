SELECT
    id AS work_id,
    cited_by_count AS declared_count,
    CAST(coalesce(list_sum(
        TRY_CAST(TRY_CAST(counts_by_year AS JSON) ->> '$[*].cited_by_count' AS BIGINT[])
    ), 0) AS BIGINT) AS yearly_sum,
    coalesce(found, 0) AS observed_count,
    declared_count - observed_count AS unexplained
FROM current_works
LEFT JOIN (SELECT cited AS id, count(*) AS found FROM citation_links GROUP BY cited) USING (id)
