WITH entries AS (
    SELECT stored, unnest(map_entries(TRY_CAST(parsed AS MAP(VARCHAR, JSON)))) AS entry
    FROM (
        SELECT DISTINCT abstract_inverted_index AS stored, TRY_CAST(stored AS JSON) AS parsed
        FROM works
    )
),
sound AS (
    SELECT
        stored,
        coalesce(max(list_max(TRY_CAST(entry.value AS BIGINT[]))), 0) AS last_place
    FROM entries
    GROUP BY stored
    HAVING last_place <= 100000
        AND bool_and(regexp_full_match(entry.value, '\[(\d{1,6}(,\d{1,6})*)?\]') IS TRUE)
),
placed AS (
    SELECT stored, place, max(entry.key) AS word
    FROM (SELECT *, unnest(TRY_CAST(entry.value AS BIGINT[])) AS place FROM entries)
    GROUP BY ALL
),
rebuilt AS (
    SELECT stored, string_agg(coalesce(word, ''), ' ' ORDER BY place) AS abstract
    FROM (SELECT stored, unnest(range(last_place + 1)) AS place FROM sound)
    LEFT JOIN placed USING (stored, place)
    GROUP BY stored
)
SELECT id AS work_id, doi, title, abstract
FROM works LEFT JOIN rebuilt ON abstract_inverted_index = stored
