SELECT DISTINCT id AS citing, cited
FROM current_works, unnest(TRY_CAST(referenced_works AS JSON) ->> '$[*]') AS listed(cited)
WHERE cited <> id AND cited IN (SELECT id FROM works)
