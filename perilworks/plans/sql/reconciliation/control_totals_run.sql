-- uses: reconciled_figures, geocode_threshold_check
WITH units AS (
    SELECT check_name, name, starts_with(name, 'USFL_') AS is_flood,
           bool_or(status IN ('MISMATCH', 'FAIL')) AS wrong, bool_or(status = 'MISSING') AS lacking
    FROM (SELECT check_name, name, status FROM reconciled_figures
          UNION ALL SELECT 'geocode_threshold_check', portname, status FROM geocode_threshold_check)
    GROUP BY ALL
), lines AS (
    SELECT *, unnest([false, true]) AS is_flood
    FROM (VALUES ('extraction_reconcile'), ('import_edm_reconcile'), ('edm_geocoding_reconcile'),
                 ('geocode_threshold_check')) c(check_name)
)
SELECT check_name, is_flood, count(name) AS units,
       count(name) FILTER (NOT wrong AND NOT lacking) AS matched,
       count(name) FILTER (wrong) AS mismatched,
       count(name) FILTER (lacking AND NOT wrong) AS incomplete,
       count(name) FILTER (wrong OR lacking) = 0 AS all_matched
FROM lines LEFT JOIN units USING (check_name, is_flood)
GROUP BY check_name, is_flood
