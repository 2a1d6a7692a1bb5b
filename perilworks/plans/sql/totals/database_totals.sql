-- Portfolio totals of the cycle's databases, both before and after the split.
-- uses: account_memberships, account_policies, portfolio_split
WITH members AS (
    SELECT after_split, db_name, accgrpid, db_name ILIKE '%USFL%' AS flood,
           if(flood AND m.portname ILIKE '%clay%', 'USFL_Other_Clay', m.portname) AS portname,
           flood AND m.portname = 'USFL_Commercial' AS commercial
    FROM (SELECT unnest([false, true]) AS after_split, db_name, accgrpid, portname
          FROM account_memberships
          UNION ALL
          SELECT true, db_name, accgrpid, portname FROM portfolio_split) m
    WHERE db_name ILIKE '%EDM%' AND db_name ILIKE '%202509%' AND db_name ILIKE '%Quarterly%'
), on_policies AS (
    SELECT after_split, flood, db_name, portname,
           if(flood, count(DISTINCT accgrpid), count(*)) AS policy_count,
           sum(blanpreamt) AS policy_premium, sum(undcovamt) AS attachment_point,
           sum(blandedamt) AS policy_deductible,
           sum(if(commercial,
                  coalesce(list_sum(coverage_limits), 0)
                      + coalesce(blanlimamt, 0) * greatest(coalesce(len(coverage_limits), 0), 1),
                  blanlimamt)) AS policy_limit,
           sum(if(flood, list_sum(condition_limits), 0)) AS policy_sublimit
    FROM members JOIN account_policies USING (db_name, accgrpid)
    GROUP BY 1, 2, 3, 4
), on_locations AS (
    SELECT after_split, flood, db_name, portname,
           count(DISTINCT upper(rtrim(locnum))) AS location_count, count(locnum) AS location_rows,
           sum(list_sum([c.valueamt FOR c IN coverages])) AS replacement_value,
           sum(list_sum([c.limitamt FOR c IN coverages])) AS location_limit,
           sum(list_sum([c.deductamt FOR c IN coverages]
               || [d.sitededamt FOR d IN details
                   IF (commercial AND d.peril = 'hu')
                      OR (NOT flood AND d.peril IN ('eq', 'hu', 'to', 'fr'))])) AS location_deductible
    FROM members JOIN edm_locations USING (db_name, accgrpid)
    GROUP BY 1, 2, 3, 4
)
SELECT after_split, flood, db_name, portname,
       coalesce(COLUMNS(* EXCLUDE (after_split, flood, db_name, portname)), 0)
FROM (FROM on_policies FULL JOIN on_locations USING (after_split, flood, db_name, portname))
