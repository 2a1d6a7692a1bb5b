-- uses: account_memberships, split_rules, portfolio_split
WITH bases AS (
    SELECT DISTINCT db_name, name AS base
    FROM platform_objects
    WHERE kind = 'portfolio' AND contains(upper(db_name), '202509_QUARTERLY')
      AND (name IN (SELECT base FROM split_rules)
           OR regexp_full_match(name, 'CB(EQ|HU)|US(FL|IF)_(Commercial|Excess)'))
), sized AS (
    SELECT *,
           (SELECT count(DISTINCT accgrpid) FROM account_memberships m
            WHERE m.db_name = b.db_name AND upper(rtrim(m.portname)) = upper(b.base)) AS accounts,
           (SELECT count(DISTINCT accgrpid) FROM portfolio_split s
            WHERE s.db_name = b.db_name AND s.base = b.base) AS assigned
    FROM bases b
)
SELECT db_name, coalesce(r.portname, base) AS portname, base,
       if(rule IS NULL, 'SKIPPED', 'CREATED') AS status,
       (SELECT count(*) FROM portfolio_split s
        WHERE s.db_name = sized.db_name AND s.portname = r.portname) AS account_count,
       accounts AS base_accounts, accounts - assigned AS unassigned_accounts
FROM sized LEFT JOIN split_rules r USING (base)
