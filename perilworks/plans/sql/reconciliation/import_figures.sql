-- uses: import_totals_perils, import_totals_flood
SELECT *
FROM (FROM import_totals_flood UNION ALL BY NAME FROM import_totals_perils)
UNPIVOT INCLUDE NULLS (figure FOR attribute IN (COLUMNS(* EXCLUDE (date_value, exposure_group))))
