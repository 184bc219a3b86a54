SELECT
    id AS work_id,
    field_id,
    count(*) OVER peers AS peer_count,
    sum(cited_by_count) OVER peers / peer_count AS expected_citations,
    cited_by_count / nullif(expected_citations, 0) AS normalized_citations,
    (rank() OVER (peers ORDER BY cited_by_count) - 1) / peer_count AS percentile
FROM current_works
WHERE field_id IS NOT NULL
    AND publication_year IS NOT NULL
    AND type IS NOT NULL
    AND cited_by_count IS NOT NULL
WINDOW peers AS (PARTITION BY field_id, publication_year, type)
