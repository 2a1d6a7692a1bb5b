SELECT db_name, accgrpid, m.portacctid, m.portname
FROM (SELECT db_name, accgrpid, unnest(portfolios) AS m FROM edm_accounts)
