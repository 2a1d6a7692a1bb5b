SELECT db_name, accgrpid, p.*
FROM (SELECT db_name, accgrpid, unnest(policies) AS p FROM edm_accounts)
