-- Each exposure once per non-flood program that imports it.
-- uses: peril_exposures
SELECT e.*, p.program, p.book, p.policytype
FROM peril_exposures e
JOIN (VALUES ('USEQ', 'mainland', 'eq', 1), ('USFF', 'mainland', 'ff', 1),
             ('USOW', 'mainland', 'th', 3), ('USWF', 'mainland', 'ff', 5),
             ('USHU_Full', 'hurricane', 'hu', 2), ('USIF_Full', 'hurricane', 'hu', 4),
             ('USHU_Leak', 'hurricane', 'hu', 2),
             ('CBEQ', 'caribbean', 'eq', 1), ('CBHU', 'caribbean', 'hu', 2))
     p(program, book, peril, policytype) USING (peril)
WHERE CASE WHEN book = 'caribbean'
           THEN upper(rtrim(state)) IN ('PR', 'VI') AND upper(rtrim(covered)) = 'Y'
                AND upper(rtrim(bucket)) <> 'NULL' AND upper(rtrim(main_bu)) <> 'CLAY'
           ELSE upper(rtrim(state)) NOT IN ('PR', 'VI', 'GU') AND upper(rtrim(modeled)) = 'Y' END
  AND CASE WHEN program LIKE '%Full' THEN upper(rtrim(flood_flag)) = 'Y'
           WHEN program LIKE '%Leak' THEN upper(rtrim(flood_flag)) <> 'Y'
           ELSE true END
