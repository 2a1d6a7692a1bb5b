-- uses: peril_accounts, import_locations_perils
WITH pairs AS (
    SELECT a.*, l.* EXCLUDE (date_value, program, accntnum),
           upper(rtrim(usertxt2)) = 'CLAY' AS by_client,
           a.program IN ('USFF', 'USWF', 'USOW', 'USHU_Leak') AS detailed
    FROM peril_accounts a
    LEFT JOIN import_locations_perils l ON l.date_value = a.date_value AND l.program = a.program
         AND upper(rtrim(l.accntnum)) = upper(rtrim(a.accntnum))
    WHERE a.program <> 'USIF_Full'
), labelled AS (
    SELECT *, policyusertxt1 AS label FROM pairs WHERE by_client AND book <> 'caribbean'
    UNION ALL
    SELECT p.*, if(detailed AND upper(rtrim(product_group)) = 'VOL. HO (HIP)', accntname, product_group)
    FROM pairs p
    JOIN product_groups g ON upper(rtrim(g.product_group_roe)) = upper(rtrim(p.accntname))
    WHERE NOT by_client AND NOT (detailed AND product_group IS NULL)
)
SELECT date_value, upper(concat(program[:4], '_', rtrim(label), program[5:])) AS exposure_group,
       count(*) AS policy_count, sum(blanpreamt) AS policy_premium, sum(blanlimamt) AS policy_limit,
       count(DISTINCT upper(rtrim(accntnum))) AS location_count,
       sum(cv4val + cv5val + cv6val + cv7val) AS replacement_value,
       sum(cv4limit + cv5limit + cv6limit + cv7limit) AS location_limit,
       if(bool_and(by_client AND program = 'USWF') AND coalesce(replacement_value, 0) = 0, NULL,
          sum(cv4ded + cv5ded + cv6ded + cv7ded + siteded)) AS location_deductible
FROM labelled
GROUP BY 1, 2
