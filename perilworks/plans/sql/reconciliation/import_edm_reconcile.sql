-- uses: import_figures, database_totals, newest_sheet_rows
WITH mapping AS (
    SELECT upper(rtrim(cells ->> 'ExposureGroup')) AS exposure_group,
           arg_max(cells ->> 'Portname', row_num) AS mapped
    FROM newest_sheet_rows
    WHERE sheet = 'ExposureGroup <-> Portname'
    GROUP BY 1
), sent AS (
    SELECT upper(rtrim(coalesce(mapped, exposure_group))) AS portname, attribute,
           sum(figure) AS left_value
    FROM import_figures LEFT JOIN mapping USING (exposure_group)
    WHERE date_value = '202509'
    GROUP BY 1, 2
), held AS (
    SELECT upper(rtrim(portname)) AS portname, attribute, sum(figure) AS right_value
    FROM (SELECT * EXCLUDE (after_split, flood, db_name, location_rows)
          FROM database_totals WHERE after_split)
    UNPIVOT (figure FOR attribute IN (COLUMNS(* EXCLUDE (portname))))
    GROUP BY 1, 2
)
SELECT *, right_value - left_value AS difference,
       CASE difference = 0 WHEN true THEN 'MATCH' WHEN false THEN 'MISMATCH' ELSE 'MISSING' END AS status
FROM sent FULL JOIN held USING (portname, attribute)
WHERE starts_with(portname, 'USFL_')
   OR attribute NOT IN ('attachment_point', 'policy_deductible', 'policy_sublimit')
