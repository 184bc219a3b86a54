SELECT
    institution_id,
    publication_year,
    count(DISTINCT work_id) AS works_count,
    sum(1 / team_size / len(named)) AS fractional_works,
    count(DISTINCT work_id) FILTER ((item ->> 'is_corresponding') = 'true') AS corresponding_works
FROM
    (SELECT *, list_distinct(item ->> '$.institutions[*].id') AS named FROM authorship_items),
    unnest(named) AS entries(institution_id)
WHERE publication_year IS NOT NULL
GROUP BY institution_id, publication_year
