-- uses: workbook_structure_checks, workbook_cell_checks, workbook_reference_checks
-- uses: workbook_grouping_checks, workbook_settings
WITH findings AS (
    SELECT configuration_id, count(*) FILTER (code <> 'EMPTY-GROUP') AS errors,
           count(*) FILTER (code = 'EMPTY-GROUP') AS warnings
    FROM (FROM workbook_structure_checks UNION ALL BY NAME FROM workbook_cell_checks
          UNION ALL BY NAME FROM workbook_reference_checks
          UNION ALL BY NAME FROM workbook_grouping_checks)
    GROUP BY 1
), cycles AS (
    SELECT configuration_id, max(value) FILTER (setting = 'Current Date Value') AS date_value,
           max(value) FILTER (setting = 'Cycle Type') AS cycle_type
    FROM workbook_settings GROUP BY 1
)
SELECT configuration_id, date_value, cycle_type, count(DISTINCT sheet) AS sheet_count,
       count(*) AS row_count, coalesce(errors, 0) AS error_count,
       coalesce(warnings, 0) AS warning_count, if(errors > 0, 'ERROR', 'VALID') AS status
FROM sheet_rows LEFT JOIN findings USING (configuration_id) LEFT JOIN cycles USING (configuration_id)
GROUP BY ALL
