-- uses: import_locations_perils, account_memberships
WITH valued AS (
    SELECT program, locnum, true AS sent, list_sum([cv4val, cv5val, cv6val, cv7val]) AS worth
    FROM import_locations_perils WHERE date_value = '202509'
    UNION ALL
    SELECT portname, locnum, false, list_sum([c.valueamt FOR c IN coverages])
    FROM edm_locations
    JOIN (SELECT DISTINCT db_name, accgrpid, portname FROM account_memberships)
         USING (db_name, accgrpid)
    WHERE contains(upper(db_name), '202509_QUARTERLY')
      AND portname IN ('CBEQ', 'CBHU', 'USEQ', 'USFF', 'USOW', 'USWF', 'USHU_Full', 'USHU_Leak',
                       'USIF_Full')
), compared AS (
    SELECT program, upper(rtrim(locnum)) AS locnum,
           count(*) FILTER (sent) AS import_rows, count(*) FILTER (NOT sent) AS edm_rows,
           coalesce(sum(worth) FILTER (sent), 0) AS import_value,
           coalesce(sum(worth) FILTER (NOT sent), 0) AS edm_value
    FROM valued GROUP BY 1, 2
)
SELECT program, locnum,
       CASE WHEN edm_rows = 0 THEN 'MISSING_IN_EDM' WHEN import_rows = 0 THEN 'EXTRA_IN_EDM'
            WHEN import_rows <> edm_rows THEN 'ROW_COUNT' ELSE 'VALUE' END AS finding,
       import_rows, edm_rows, import_value, edm_value
FROM compared
WHERE import_rows <> edm_rows OR import_value <> edm_value
