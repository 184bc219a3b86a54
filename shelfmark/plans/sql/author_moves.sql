WITH main AS (
    SELECT author_id, publication_year AS to_year, body AS to_institution_id
    FROM (SELECT *, item ->> '$.institutions[0].id' AS body FROM authorship_items)
    WHERE author_id IS NOT NULL AND publication_year IS NOT NULL AND body IS NOT NULL
    GROUP BY author_id, publication_year, body
    QUALIFY row_number() OVER (
        PARTITION BY author_id, publication_year ORDER BY count(DISTINCT work_id) DESC, body
    ) = 1
)
SELECT
    author_id,
    to_year,
    lag(to_year) OVER career AS from_year,
    lag(to_institution_id) OVER career AS from_institution_id,
    to_institution_id
FROM main
WINDOW career AS (PARTITION BY author_id ORDER BY to_year)
QUALIFY from_institution_id <> to_institution_id
