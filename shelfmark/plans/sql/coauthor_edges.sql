SELECT
    a.author_id AS author_a,
    b.author_id AS author_b,
    count(*) AS joint_works,
    sum(1 / (authors - 1)) AS weight,
    min(a.publication_year) AS first_year,
    max(a.publication_year) AS last_year
FROM (SELECT *, count(*) OVER (PARTITION BY work_id) AS authors FROM work_authors) AS a
JOIN work_authors AS b ON a.work_id = b.work_id AND a.author_id < b.author_id
GROUP BY author_a, author_b
