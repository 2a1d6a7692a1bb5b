-- uses: newest_sheet_rows
SELECT database,
       (SELECT count(*) FROM platform_objects
        WHERE if(kind = 'edm', name, db_name) = database) AS objects,
       (SELECT count(*) FROM edm_accounts WHERE db_name = database) AS accounts,
       (SELECT count(*) FROM edm_locations WHERE db_name = database) AS locations
FROM (SELECT DISTINCT cells ->> 'Database' AS database
      FROM newest_sheet_rows WHERE sheet = 'Databases')
WHERE database IN (SELECT if(kind = 'edm', name, db_name) FROM platform_objects
                   UNION SELECT db_name FROM edm_accounts UNION SELECT db_name FROM edm_locations)
