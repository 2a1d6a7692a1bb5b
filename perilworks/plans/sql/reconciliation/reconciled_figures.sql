-- uses: extraction_reconcile, import_edm_reconcile, edm_geocoding_reconcile
SELECT 'extraction_reconcile' AS check_name, exposure_group AS name, attribute, difference, status
FROM extraction_reconcile WHERE date_value = '202509'
UNION ALL
SELECT 'import_edm_reconcile', portname, attribute, difference, status FROM import_edm_reconcile
UNION ALL
SELECT 'edm_geocoding_reconcile', portname, attribute, difference, status FROM edm_geocoding_reconcile
