-- uses: geocoding_summary, database_totals, newest_sheet_rows
WITH geocoded AS (
    SELECT portname, unnest(['location_count', 'location_limit', 'replacement_value']) AS attribute,
           unnest([sum(risk_count)::DECIMAL(28, 2), sum(tiv), sum(trv)]) AS left_value
    FROM geocoding_summary GROUP BY portname
), held AS (
    SELECT portname, unnest(['location_count', 'location_limit', 'replacement_value']) AS attribute,
           unnest([sum(location_count)::DECIMAL(28, 2), sum(location_limit), sum(replacement_value)])
               AS right_value
    FROM database_totals WHERE NOT after_split GROUP BY portname
)
SELECT *, right_value - left_value AS difference,
       CASE difference = 0 WHEN true THEN 'MATCH' WHEN false THEN 'MISMATCH' ELSE 'MISSING' END AS status
FROM geocoded FULL JOIN held USING (portname, attribute)
WHERE EXISTS (FROM geocoding_summary)
  AND portname IN (SELECT cells ->> 'Portfolio' FROM newest_sheet_rows
                   WHERE sheet = 'Portfolios' AND (cells ->> 'Base Portfolio?') = 'Y')
