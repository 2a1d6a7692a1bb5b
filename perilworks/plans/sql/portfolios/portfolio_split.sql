-- uses: account_memberships, account_policies, split_rules
SELECT DISTINCT db_name, r.portname, accgrpid, base
FROM edm_accounts
JOIN account_memberships m USING (db_name, accgrpid)
LEFT JOIN account_policies USING (db_name, accgrpid)
JOIN split_rules r ON upper(base) = upper(rtrim(m.portname))
WHERE contains(upper(db_name), '202509_QUARTERLY')
  AND (rule NOT LIKE 'HIP%' OR upper(rtrim(usertxt2)) = 'LEND')
  AND CASE rule
      WHEN 'Lender_P' THEN usertxt1 ILIKE '%lender%'
           AND (base NOT LIKE '%Other' OR upper(rtrim(userid1)) <> 'PUERTO RICO - FLD -')
      WHEN 'CB' THEN usertxt1 ILIKE '%lender%' AND upper(rtrim(userid1)) = 'PUERTO RICO - FLD -'
      WHEN 'HIP1' THEN userid1 ILIKE '%HIP 1.0%'
      WHEN 'HIP2_50' THEN userid1 ILIKE '%HIP 2.0%' AND inceptdate < DATE '2024-01-01'
      WHEN 'HIP2_75' THEN userid1 ILIKE '%HIP 2.0%' AND inceptdate >= DATE '2024-01-01'
      WHEN 'Manufactured' THEN usertxt1 ILIKE '%mobile%'
      WHEN 'Renters' THEN usertxt1 ILIKE '%renter%'
      WHEN 'Condo' THEN usertxt1 ILIKE '%condo%'
      WHEN 'CHFS' THEN usertxt1 ILIKE '%choice%'
      WHEN 'Other' THEN usertxt1 ILIKE '%other%' AND usertxt2 NOT ILIKE '%clay%'
      WHEN 'Clay_Mortgage' THEN usertxt2 ILIKE '%clay%' AND useridtxt1 ILIKE '%mortgage%'
      WHEN 'Clay_Homes' THEN usertxt2 ILIKE '%clay%' AND useridtxt1 ILIKE '%homes%' END
