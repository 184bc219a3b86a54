SELECT
    written.author_id,
    count(citing) AS citations,
    count(own.work_id) AS self_citations,
    self_citations / nullif(citations, 0) AS self_share
FROM work_authors AS written
LEFT JOIN citation_links ON cited = written.work_id
LEFT JOIN work_authors AS own ON own.work_id = citing AND own.author_id = written.author_id
GROUP BY written.author_id
