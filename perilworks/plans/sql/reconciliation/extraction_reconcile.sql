-- uses: working_totals_perils, working_totals_flood_commercial, working_totals_flood_excess_other
-- uses: import_figures
WITH working AS (
    SELECT *
    FROM (FROM working_totals_flood_commercial
          UNION ALL BY NAME FROM working_totals_flood_excess_other
          UNION ALL BY NAME
          SELECT * EXCLUDE (gross_exposed_limit), location_count AS policy_count
          FROM working_totals_perils)
    UNPIVOT INCLUDE NULLS (figure FOR attribute IN (COLUMNS(* EXCLUDE (date_value, exposure_group))))
)
SELECT date_value, exposure_group, attribute, l.figure AS left_value, r.figure AS right_value,
       r.figure - l.figure AS difference,
       CASE difference = 0 WHEN true THEN 'MATCH' WHEN false THEN 'MISMATCH' ELSE 'MISSING' END AS status
FROM working l FULL JOIN import_figures r USING (date_value, exposure_group, attribute)
WHERE starts_with(exposure_group, 'USFL_')
   OR attribute NOT IN ('attachment_point', 'policy_deductible', 'policy_sublimit')
