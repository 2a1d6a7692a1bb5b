-- uses: workbook_cells, workbook_settings, expected_headers
WITH sheets AS (
    SELECT DISTINCT configuration_id, sheet FROM sheet_rows
), expected_settings AS (
    SELECT 'Metadata' AS sheet, unnest(names) AS setting, kinds, pattern FROM (VALUES
        (['Current Date Value', 'Export RDM Name', 'Cycle Type'], ['VARCHAR'], '.*'),
        (['EDM Data Version', 'Geocode Version', 'Hazard Version'], ['VARCHAR'], '[0-9].*'),
        (['Validate DLM Model Versions?', 'Validate HD Model Versions?'], ['VARCHAR'], 'Y|N'),
        (['DLM Model Version', 'Wildfire HD Model Version', 'SCS HD Model Version'],
         ['BIGINT', 'UBIGINT'], '.*'),
        (['Inland Flood HD Model Version'], ['BIGINT', 'UBIGINT', 'DOUBLE'], '.*')
    ) s(names, kinds, pattern)
), settings AS (
    SELECT *, s.setting IS NULL AS absent
    FROM sheets JOIN expected_settings USING (sheet)
    LEFT JOIN workbook_settings s USING (configuration_id, setting)
)
SELECT configuration_id, sheet, 'STRUCT-001' AS code, sheet AS subject
FROM (SELECT configuration_id, unnest((SELECT list(sheet) FROM expected_headers)) AS sheet FROM sheets
      EXCEPT FROM sheets)
UNION ALL
SELECT configuration_id, sheet, 'STRUCT-002', header
FROM sheets JOIN expected_headers USING (sheet)
ANTI JOIN workbook_cells USING (configuration_id, sheet, header)
WHERE sheet <> 'Metadata'
UNION ALL
SELECT configuration_id, sheet, 'STRUCT-003', setting FROM settings WHERE absent
UNION ALL
SELECT configuration_id, sheet, 'TYPE-002', setting FROM settings
WHERE value IS NOT NULL AND NOT list_contains(kinds, json_kind)
UNION ALL
SELECT configuration_id, sheet, 'FMT-001', setting FROM settings
WHERE NOT regexp_full_match(value, pattern, 's')
