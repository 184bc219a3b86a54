SELECT *, record ->> 'id' AS id
FROM raw_lines ANTI JOIN misfit_members USING (entity, folder_date, file_name, line_no)
WHERE record IS NOT NULL
