SELECT
    giver.field_id AS citing_field_id,
    taker.field_id AS cited_field_id,
    count(*) AS citations,
    count(*) / sum(count(*)) OVER (PARTITION BY giver.field_id) AS citing_share
FROM citation_links
JOIN current_works AS giver ON giver.id = citing
JOIN current_works AS taker ON taker.id = cited
WHERE giver.field_id IS NOT NULL AND taker.field_id IS NOT NULL
GROUP BY giver.field_id, taker.field_id
