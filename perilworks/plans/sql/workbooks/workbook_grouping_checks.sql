-- uses: workbook_cells, group_rows
WITH findings AS (
    SELECT configuration_id, row_num, 'Group_Name' AS header,
           unnest([if(group_name IS NULL, 'NULL-001', NULL),
                   if(group_name IS NOT NULL AND row_num > first_row, 'DUPLICATE', NULL),
                   if(len(items) = 0, 'EMPTY-GROUP', NULL)]) AS code,
           group_name AS value
    FROM (SELECT *, min(row_num) OVER (PARTITION BY configuration_id, group_name) AS first_row
          FROM group_rows)
    UNION ALL
    SELECT configuration_id, row_num, header, 'REF-003', value
    FROM workbook_cells c
    ANTI JOIN (FROM workbook_cells WHERE sheet = 'Portfolios' AND header = 'Portfolio'
               OR sheet = 'Analysis Table' AND header = 'Analysis Name') USING (configuration_id, value)
    WHERE sheet = 'Groupings' AND regexp_full_match(header, 'Item([1-9]|[1-4][0-9]|50)')
      AND value IS NOT NULL
      AND NOT EXISTS (FROM group_rows g WHERE g.configuration_id = c.configuration_id
                      AND g.group_name = c.value AND g.row_num < c.row_num)
)
SELECT *, if(code = 'EMPTY-GROUP', 'WARNING', 'ERROR') AS severity FROM findings WHERE code IS NOT NULL
