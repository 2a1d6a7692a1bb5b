-- uses: geocoding_summary, newest_sheet_rows
WITH portfolios AS (
    SELECT portname, sum(risk_count) AS all_risks,
           coalesce((SELECT arg_max(cells ->> 'Import File', row_num) FROM newest_sheet_rows
                     WHERE sheet = 'Portfolios' AND (cells ->> 'Portfolio') = portname
                       AND (cells ->> 'Import File') <> ''), portname) AS import_file
    FROM geocoding_summary GROUP BY portname
), thresholds AS (
    SELECT row_num, cells ->> 'Import File' AS import_file, cells ->> 'Geocode Level' AS geocode_level,
           try_cast(cells ->> '% of Grand Total' AS DOUBLE) AS expected,
           try_cast(cells ->> 'Threshold %' AS DOUBLE) AS margin
    FROM newest_sheet_rows
    WHERE sheet = 'GeoHaz Thresholds'
      AND json_type(cells, '% of Grand Total') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
      AND json_type(cells, 'Threshold %') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
), counted AS (
    SELECT *, (SELECT coalesce(sum(risk_count), 0)::BIGINT FROM geocoding_summary s
               WHERE s.portname = p.portname AND description = geocode_level) AS risks
    FROM portfolios p JOIN thresholds USING (import_file)
    WHERE all_risks > 0
)
SELECT portname, row_num, import_file, geocode_level,
       greatest(expected - margin, 0) AS min_pct, least(expected + margin, 100) AS max_pct,
       round_even(100000 * risks / all_risks, 0) / 1000 AS actual_pct, risks AS risk_count,
       if(100 * risks / all_risks BETWEEN min_pct AND max_pct, 'PASS', 'FAIL') AS status
FROM counted
