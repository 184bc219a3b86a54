SELECT
    author_id,
    count(*) AS works_count,
    count(*) FILTER (is_first) AS first_author_works,
    min(publication_year) AS first_year,
    max(publication_year) AS last_year,
    CAST(sum(citation_count) AS BIGINT) AS citations,
    count(*) FILTER (citation_count >= place) AS h_index,
    count(*) FILTER (citation_count >= 10) AS i10_index
FROM (
    SELECT *, row_number() OVER (PARTITION BY author_id ORDER BY citation_count DESC) AS place
    FROM work_authors
)
GROUP BY author_id
