SELECT configuration_id, row_num, cells, cells ->> 'Analysis Name' AS name,
       cells ->> 'Database' AS db_name,
       [cells ->> ('Reinsurance Treaty ' || n) FOR n IN range(1, 6)] AS treaties
FROM sheet_rows
WHERE sheet = 'Analysis Table'
