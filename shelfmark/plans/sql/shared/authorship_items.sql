SELECT
    id AS work_id,
    publication_year,
    coalesce(cited_by_count, 0) AS citation_count,
    json_array_length(TRY_CAST(authorships AS JSON)) AS team_size,
    item ->> '$.author.id' AS author_id,
    item
FROM current_works, unnest(TRY_CAST(authorships AS JSON) -> '$[*]') AS listed(item)
