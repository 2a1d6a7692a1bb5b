-- uses: workbook_settings
WITH workbooks AS (
    SELECT configuration_id, max(value) FILTER (setting = 'Current Date Value') AS period,
           max(value) FILTER (setting = 'Export RDM Name') AS rdm_name,
           max(value) FILTER (setting = 'DLM Model Version') AS version
    FROM workbook_settings GROUP BY 1
), databases AS (
    SELECT configuration_id, d.name, string_split(d.name, '_')[-1] AS peril,
           (SELECT arg_min_null(details ->> 'databaseName', object_id) FROM platform_objects o
            WHERE kind = 'edm' AND o.name = d.name) AS physical
    FROM (SELECT *, cells ->> 'Database' AS name FROM sheet_rows WHERE sheet = 'Databases') d
    WHERE d.name IS NOT NULL
), variables(configuration_id, variable_name, variable_value) AS (
    SELECT configuration_id, 'srcedm_' || peril, name FROM databases
    UNION ALL SELECT configuration_id, 'DB_' || peril, coalesce(physical, name) FROM databases
    UNION ALL SELECT configuration_id, 'current_date_value', period FROM workbooks
    UNION ALL SELECT configuration_id, 'DB_USAP', rdm_name FROM workbooks
    UNION ALL SELECT configuration_id, 'model_version', 'RM v' || version FROM workbooks
              WHERE version IS NOT NULL AND try_cast(version AS DOUBLE) IS DISTINCT FROM 0
    UNION ALL
    SELECT configuration_id, 'products_and_perils',
           concat('[', string_agg(cells, ',' ORDER BY row_num) FILTER (sheet = 'Products and Perils'), ']')
    FROM sheet_rows GROUP BY 1
)
SELECT configuration_id, strftime(last_day(try_strptime(period, '%Y%m')), '%m/%d/%Y') AS inforce_date,
       variable_name, variable_value
FROM variables JOIN workbooks USING (configuration_id)
WHERE regexp_full_match(period, '[0-9]{4}(0[1-9]|1[0-2])')
