-- uses: account_memberships
SELECT db_name, portname, address.georesolutioncode AS georesolutioncode,
       if(address.georesolutioncode BETWEEN 1 AND 10,
          ['Coordinate', 'Street address', 'High Resolution Postcode / Street Block', 'Street Name',
           'Postcode', 'City District/ Admin4', 'City/Town', 'District / Municipality/Admin3',
           'County/Admin2', 'State/Province/Admin1'][address.georesolutioncode],
          'Null') AS description,
       count(DISTINCT upper(rtrim(locnum))) AS risk_count,
       sum(c.limitamt) AS tiv, sum(c.valueamt) AS trv
FROM account_memberships
JOIN (SELECT *, unnest(coverages) AS c FROM edm_locations) USING (db_name, accgrpid)
WHERE db_name ILIKE '%EDM%' AND db_name ILIKE '%202509%' AND db_name ILIKE '%Quarterly%'
  AND address IS NOT NULL
  AND regexp_full_match(upper(portname), 'CB(EQ|HU)|US(EQ|FF|ST|OW|WF|HU_FULL|HU_LEAK|IF_FULL)'
                                         || '|US(FL|IF)_(OTHER|COMMERCIAL|EXCESS)')
GROUP BY ALL
