WITH links AS (
    SELECT DISTINCT id AS work_id, link.kind AS link_kind, unnest(link.ids) AS target
    FROM current_works, unnest([
        {kind: 'works', ids: TRY_CAST(referenced_works AS JSON) ->> '$[*]'},
        {kind: 'authors', ids: TRY_CAST(authorships AS JSON) ->> '$[*].author.id'},
        {kind: 'institutions', ids: TRY_CAST(authorships AS JSON) ->> '$[*].institutions[*].id'},
        {kind: 'sources', ids: TRY_CAST(locations AS JSON) ->> '$[*].source.id'},
        {kind: 'topics', ids: TRY_CAST(topics AS JSON) ->> '$[*].id'}
    ]) AS kinds(link)
),
known AS (
    SELECT entity AS link_kind, id AS target, true AS found
    FROM good_records
    WHERE entity <> 'works'
    UNION
    SELECT 'works', id, true FROM works
)
SELECT
    link_kind,
    count(target) AS links,
    count(DISTINCT target) AS targets,
    count(target) FILTER (found IS NULL) AS dangling_links,
    count(DISTINCT target) FILTER (found IS NULL) AS dangling_targets
FROM unnest(['works', 'authors', 'institutions', 'sources', 'topics']) AS kinds(link_kind)
LEFT JOIN links USING (link_kind)
LEFT JOIN known USING (link_kind, target)
GROUP BY link_kind
