WITH per_work AS (
    SELECT
        id,
        coalesce(cited_by_count, 0) AS citation_count,
        level_name,
        IF(level_name = 'topic', item, json_extract(item, level_name)) ->> 'id' AS node_id,
        min(IF(level_name = 'topic', item, json_extract(item, level_name)) ->> 'display_name')
            AS node_name,
        sum(TRY_CAST(item -> 'score' AS DOUBLE)) AS score
    FROM
        current_works,
        unnest(TRY_CAST(topics AS JSON) -> '$[*]') AS entries(item),
        unnest(['topic', 'subfield', 'field', 'domain']) AS levels(level_name)
    GROUP BY ALL
)
SELECT
    level_name,
    node_id,
    min(node_name) AS display_name,
    count(*) AS works_count,
    CAST(sum(citation_count) AS BIGINT) AS citations,
    coalesce(sum(score), 0) AS score_sum
FROM per_work
WHERE node_id IS NOT NULL
GROUP BY level_name, node_id
