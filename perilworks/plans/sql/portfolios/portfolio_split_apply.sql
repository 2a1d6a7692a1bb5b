-- uses: account_memberships, split_rules, portfolio_split
WITH stored AS (
    SELECT db_name, name AS base, (details ->> 'portinfoid')::BIGINT AS id
    FROM platform_objects WHERE kind = 'portfolio'
), created AS (
    SELECT db_name, portname,
           row_number() OVER (PARTITION BY db_name ORDER BY base, rule_order)
               + (SELECT coalesce(max(id), 0) FROM stored WHERE db_name = b.db_name) AS portinfoid
    FROM (SELECT DISTINCT db_name, base FROM stored) b JOIN split_rules USING (base)
), ids AS (
    SELECT db_name, accgrpid, min(portacctid) AS lowest,
           max(max(portacctid)) OVER (PARTITION BY db_name) AS seed
    FROM account_memberships GROUP BY db_name, accgrpid
)
SELECT db_name, portname, accgrpid, portinfoid,
       seed + row_number() OVER (PARTITION BY db_name ORDER BY portinfoid, lowest, accgrpid) AS portacctid
FROM portfolio_split JOIN created USING (db_name, portname) JOIN ids USING (db_name, accgrpid)
