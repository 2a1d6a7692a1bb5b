-- uses: split_rules, portfolio_split
WITH RECURSIVE steps AS (
    SELECT db_name, accgrpid, base, portname, len(portfolios)::HUGEINT AS memberships,
           row_number() OVER (PARTITION BY db_name, accgrpid, base ORDER BY rule_order) AS step,
           coalesce(locations, 0) * if(
               rule LIKE 'Clay%',
               len([p FOR p IN policies IF contains(upper(p.useridtxt1), upper(rule[6:]))]),
               1) AS factor
    FROM portfolio_split
    JOIN split_rules USING (base, portname)
    JOIN edm_accounts USING (db_name, accgrpid)
    LEFT JOIN (SELECT db_name, accgrpid, count(*) AS locations FROM edm_locations GROUP BY ALL)
         USING (db_name, accgrpid)
), replay AS (
    SELECT db_name, accgrpid, base, portname, step, memberships, memberships * factor AS inserted
    FROM steps WHERE step = 1
    UNION ALL
    SELECT db_name, accgrpid, base, s.portname, s.step, r.memberships + inserted,
           (r.memberships + inserted) * factor
    FROM replay r JOIN steps s USING (db_name, accgrpid, base)
    WHERE s.step = r.step + 1
)
SELECT db_name, portname, count(*) AS account_count, sum(inserted)::DECIMAL(38, 0) AS inserted_rows,
       count(*) FILTER (inserted = 0) AS lost_accounts,
       count(*) FILTER (inserted > 1) AS repeated_accounts
FROM replay
GROUP BY ALL
