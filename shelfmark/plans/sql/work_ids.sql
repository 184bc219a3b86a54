SELECT
    id AS work_id,
    doi,
    TRY_CAST(ids AS JSON) ->> 'native' AS native_id,
    TRY_CAST(ids AS JSON) ->> 'doi' AS ids_doi,
    TRY_CAST(ids AS JSON) ->> 'mag' AS mag,
    TRY_CAST(ids AS JSON) ->> 'pmid' AS pmid,
    TRY_CAST(ids AS JSON) ->> 'pmcid' AS pmcid
FROM works
