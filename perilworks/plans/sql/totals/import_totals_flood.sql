-- uses: import_accounts_flood_commercial, import_locations_flood_commercial
-- uses: import_accounts_flood_excess, import_locations_flood_excess
-- uses: import_accounts_flood_other, import_locations_flood_other
WITH accounts AS (
    SELECT date_value, program, accntnum, blanpreamt, blandedamt,
           blanlimamt + cov1limit + cov2limit AS limits, cond1limit
    FROM import_accounts_flood_commercial
    UNION ALL
    SELECT date_value, program, accntnum, blanpreamt, blandedamt, blanlimamt, 0
    FROM import_accounts_flood_excess
), locations AS (
    SELECT date_value, program, count(DISTINCT upper(rtrim(locnum))) AS locations,
           sum(cv4val + cv5val + cv6val + cv7val) AS worth,
           sum(cv4limit + cv5limit + cv6limit + cv7limit + combinedlim) AS cover,
           sum(cv4ded + cv5ded + cv6ded + cv7ded + siteded) AS retained
    FROM (FROM import_locations_flood_commercial
          UNION ALL BY NAME
          SELECT *, 0 AS combinedlim, 0 AS cv5ded, 0 AS cv7ded, 0 AS siteded
          FROM import_locations_flood_excess)
    GROUP BY ALL
)
SELECT date_value, upper(program) AS exposure_group, count(DISTINCT accntnum) AS policy_count,
       sum(blanpreamt) AS policy_premium, 0.00 AS attachment_point,
       sum(blandedamt) AS policy_deductible, sum(limits) AS policy_limit,
       sum(cond1limit) AS policy_sublimit, coalesce(max(locations), 0) AS location_count,
       max(worth) AS replacement_value, max(cover) AS location_limit,
       max(retained) AS location_deductible
FROM accounts LEFT JOIN locations USING (date_value, program)
WHERE program LIKE 'USFL%'
GROUP BY 1, 2
UNION ALL
SELECT a.date_value,
       concat('USFL_OTHER_', if(lobname = 'FLD Other CB', 'OTHER_CB', upper(rtrim(usertxt1)))),
       count(*), sum(blanpreamt), sum(undcovamt), sum(blandedamt), sum(blanlimamt), 0.00,
       count(DISTINCT upper(rtrim(locnum))), sum(cv4val + cv5val + cv6val + cv7val),
       sum(cv4limit + cv5limit + cv6limit + cv7limit),
       sum(cv4ded + cv5ded + cv6ded + cv7ded + siteded)
FROM import_accounts_flood_other a
LEFT JOIN import_locations_flood_other l ON l.date_value = a.date_value AND l.program = a.program
     AND upper(rtrim(l.accntnum)) = upper(rtrim(a.accntnum))
WHERE a.program = 'USFL_Other'
GROUP BY 1, 2
