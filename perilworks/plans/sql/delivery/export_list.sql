-- uses: analysis_rows, group_rows, workbook_settings
WITH entries AS (
    SELECT *, (row_number() OVER (PARTITION BY configuration_id ORDER BY section, row_num))::INT AS position,
           max(section) OVER (PARTITION BY configuration_id, name) = 2 AS is_group
    FROM (SELECT configuration_id, 1 AS section, row_num, name FROM analysis_rows
          UNION ALL SELECT configuration_id, 2, row_num, group_name FROM group_rows)
    WHERE name <> ''
)
SELECT configuration_id, position, name, position = 1 AS is_seed, is_group,
       (SELECT arg_max(db_name, a.row_num) FROM analysis_rows a
        WHERE a.configuration_id = e.configuration_id AND a.name = e.name
          AND db_name <> '' AND NOT is_group) AS edm_name,
       (SELECT value FROM workbook_settings s
        WHERE s.configuration_id = e.configuration_id AND setting = 'Export RDM Name') AS rdm_name
FROM entries e
