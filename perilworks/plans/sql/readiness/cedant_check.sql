SELECT db_name, list_sort(list_distinct(list(upper(rtrim(cedantid))))) AS cedants,
       CASE len(cedants) WHEN 0 THEN 'ENT-CEDANT-001' WHEN 1 THEN NULL ELSE 'ENT-CEDANT-002' END AS code,
       count(accgrpid) - count(cedantid) AS accounts_without_cedant
FROM (SELECT DISTINCT name AS db_name FROM platform_objects WHERE kind = 'edm')
LEFT JOIN edm_accounts USING (db_name)
GROUP BY db_name
