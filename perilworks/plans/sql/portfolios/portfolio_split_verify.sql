-- uses: account_memberships, split_rules, portfolio_split_apply, newest_sheet_rows
WITH given AS (
    SELECT DISTINCT db_name, name AS portname FROM platform_objects WHERE kind = 'portfolio'
), stored AS (
    SELECT db_name, portname, max(status) AS status
    FROM (SELECT *, 'EXISTED' AS status FROM given
          UNION ALL
          SELECT db_name, r.portname, 'CREATED' FROM given g JOIN split_rules r ON base = g.portname
          WHERE contains(upper(db_name), '202509_QUARTERLY'))
    GROUP BY ALL
), listed AS (
    SELECT db_name, portname, bool_or(planned) AS planned
    FROM (SELECT db_name, portname, false AS planned FROM stored
          WHERE contains(db_name, '202509_Quarterly')
          UNION ALL
          SELECT cells ->> 'Database', cells ->> 'Portfolio', true FROM newest_sheet_rows
          WHERE sheet = 'Portfolios')
    WHERE db_name IS NOT NULL AND portname IS NOT NULL
    GROUP BY ALL
), members AS (
    FROM (SELECT db_name, portname, accgrpid FROM account_memberships
          UNION ALL SELECT db_name, portname, accgrpid FROM portfolio_split_apply)
    SEMI JOIN stored USING (db_name, portname)
), on_accounts AS (
    SELECT db_name, portname, count(DISTINCT accgrpid) AS accounts, sum(len(policies)) AS policies,
           sum(list_sum([p.blanpreamt FOR p IN policies])) AS premium
    FROM members JOIN edm_accounts USING (db_name, accgrpid) GROUP BY db_name, portname
), on_locations AS (
    SELECT db_name, portname, count(DISTINCT locid) AS locations,
           sum(list_sum([c.valueamt FOR c IN coverages])) AS value,
           sum(list_sum([c.limitamt FOR c IN coverages])) AS limits
    FROM members JOIN edm_locations USING (db_name, accgrpid) GROUP BY db_name, portname
)
SELECT db_name, portname, planned, coalesce(status, 'MISSING') AS status,
       coalesce(accounts, 0) AS account_count, coalesce(locations, 0) AS location_count,
       coalesce(policies, 0)::BIGINT AS policy_count,
       coalesce(premium, 0)::DECIMAL(28, 2) AS policy_premium,
       coalesce(value, 0)::DECIMAL(28, 2) AS replacement_value,
       coalesce(limits, 0)::DECIMAL(28, 2) AS location_limit
FROM listed
LEFT JOIN stored USING (db_name, portname)
LEFT JOIN on_accounts USING (db_name, portname)
LEFT JOIN on_locations USING (db_name, portname)
