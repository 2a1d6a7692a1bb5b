-- What the estimated location counts approximate.
-- uses: account_memberships
SELECT ['PORTFOLIO', 'DATABASE', 'ALL'][grouping(db_name) + grouping(portname) + 1] AS level,
       db_name, portname, count(DISTINCT (db_name, locid)) AS location_rows,
       count(DISTINCT upper(rtrim(locnum))) AS locations
FROM account_memberships JOIN edm_locations USING (db_name, accgrpid)
WHERE locnum IS NOT NULL
GROUP BY ROLLUP (db_name, portname)
