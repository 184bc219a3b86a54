SELECT
    field_name,
    count(*) AS records,
    count(*) FILTER (kind <> 'null') AS non_null_values,
    min(folder_date) AS first_folder,
    max(folder_date) AS last_folder
FROM raw_members ANTI JOIN field_contracts USING (entity, field_name)
WHERE entity = 'works'
GROUP BY field_name
