-- uses: peril_accounts, import_accounts_flood_other, import_accounts_flood_commercial
-- uses: import_accounts_flood_excess, import_locations_perils, import_locations_flood_other
-- uses: import_locations_flood_commercial, import_locations_flood_excess
WITH records AS (
    SELECT date_value, program, 'Account' AS kind, blanlimamt AS amount FROM peril_accounts
    UNION ALL SELECT date_value, program, 'Account', blanlimamt FROM import_accounts_flood_other
    UNION ALL SELECT date_value, program, 'Account', blanlimamt FROM import_accounts_flood_commercial
    UNION ALL SELECT date_value, program, 'Account', blanlimamt FROM import_accounts_flood_excess
    UNION ALL SELECT date_value, program, 'Location', cv4val FROM import_locations_perils
    UNION ALL SELECT date_value, program, 'Location', cv4val FROM import_locations_flood_other
    UNION ALL SELECT date_value, program, 'Location', cv4val FROM import_locations_flood_commercial
    UNION ALL SELECT date_value, program, 'Location', cv4val FROM import_locations_flood_excess
), programs AS (
    SELECT DISTINCT date_value,
           unnest(['CBEQ', 'CBHU', 'USEQ', 'USFF', 'USOW', 'USWF', 'USHU_Full', 'USHU_Leak',
                   'USIF_Full', 'USFL_Other', 'USIF_Other', 'USFL_Commercial', 'USIF_Commercial',
                   'USFL_Excess', 'USIF_Excess']) AS program
    FROM exposures
)
SELECT date_value, program, kind,
       concat_ws('_', 'Modeling', date_value, 'Quarterly', program, kind) AS file_name,
       count(records.kind) AS row_count, coalesce(sum(amount), 0) AS amount_total
FROM (SELECT *, unnest(['Account', 'Location']) AS kind FROM programs)
LEFT JOIN records USING (date_value, program, kind)
GROUP BY ALL
