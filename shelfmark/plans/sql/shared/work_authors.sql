SELECT
    work_id,
    publication_year,
    citation_count,
    author_id,
    bool_or((item ->> 'author_position') = 'first') AS is_first
FROM authorship_items
WHERE author_id IS NOT NULL
GROUP BY ALL
