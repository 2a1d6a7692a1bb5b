SELECT configuration_id, row_num, cells ->> 'Group_Name' AS group_name,
       [item FOR item IN [cells ->> ('Item' || n) FOR n IN range(1, 51)] IF item IS NOT NULL] AS items
FROM sheet_rows
WHERE sheet = 'Groupings'
