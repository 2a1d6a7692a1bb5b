-- uses: account_memberships
SELECT db_name, portname, count(DISTINCT accgrpid) AS account_count,
       count(DISTINCT locid) AS location_count, account_count = 0 AS can_import,
       account_count > 0 AS can_split, location_count > 0 AS can_geocode
FROM (SELECT db_name, name AS portname FROM platform_objects WHERE kind = 'portfolio')
LEFT JOIN account_memberships USING (db_name, portname)
LEFT JOIN edm_locations USING (db_name, accgrpid)
GROUP BY db_name, portname
