WITH items AS (
    SELECT
        id,
        publication_year,
        TRY_CAST(item -> 'year' AS BIGINT) - publication_year AS age,
        TRY_CAST(item -> 'cited_by_count' AS BIGINT) AS received
    FROM current_works, unnest(TRY_CAST(counts_by_year AS JSON) -> '$[*]') AS entries(item)
),
cohorts AS (
    SELECT publication_year, count(*) AS cohort_size FROM current_works GROUP BY publication_year
)
SELECT
    publication_year,
    age,
    CAST(sum(received) AS BIGINT) AS citations,
    count(DISTINCT id) AS cited_works,
    CAST(sum(sum(received)) OVER (PARTITION BY publication_year ORDER BY age) AS BIGINT)
        AS cumulative_citations,
    cumulative_citations / cohort_size AS cumulative_per_work
FROM items JOIN cohorts USING (publication_year)
WHERE age IS NOT NULL AND received IS NOT NULL
GROUP BY publication_year, age, cohort_size
