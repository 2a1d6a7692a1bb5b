-- Each exposure once per modelled peril, with that peril's columns under neutral names.
SELECT *, 'eq' AS peril, eq_modeled AS modeled, eq_coverage AS covered, eq_bucket AS bucket,
       eq_limit_a AS la, eq_limit_b AS lb, eq_limit_c AS lc, eq_limit_d AS ld,
       eq_ded_a AS da, eq_ded_b AS db, eq_ded_c AS dc, eq_ded_d AS dd, eq_deductible AS on_site
FROM exposures
UNION ALL
SELECT *, 'hu', hu_modeled, hu_coverage, hu_bucket, hu_limit_a, hu_limit_b, hu_limit_c, hu_limit_d,
       hu_ded_a, hu_ded_b, hu_ded_c, hu_ded_d, hu_deductible
FROM exposures
UNION ALL
SELECT *, 'ff', ff_modeled, ff_coverage, ff_bucket, ff_limit_a, ff_limit_b, ff_limit_c, ff_limit_d,
       ff_ded_a, ff_ded_b, ff_ded_c, ff_ded_d, ff_deductible
FROM exposures
UNION ALL
SELECT *, 'th', th_modeled, NULL, th_bucket, th_limit_a, th_limit_b, th_limit_c, th_limit_d,
       th_ded_a, th_ded_b, th_ded_c, th_ded_d, th_deductible
FROM exposures
