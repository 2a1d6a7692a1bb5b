-- uses: account_memberships, account_policies
WITH records AS (
    SELECT db_name, 'portinfo' AS table_name FROM platform_objects WHERE kind = 'portfolio'
    UNION ALL SELECT db_name, 'accgrp' FROM edm_accounts
    UNION ALL SELECT db_name, 'portacct' FROM account_memberships
    UNION ALL SELECT db_name, 'policy' FROM account_policies
    UNION ALL SELECT db_name, 'property' FROM edm_locations
    UNION ALL SELECT db_name, unnest(['loccvg' FOR c IN coverages]) FROM edm_locations
    UNION ALL SELECT db_name, 'address' FROM edm_locations WHERE address IS NOT NULL
), chosen AS (
    SELECT DISTINCT name AS db_name,
           unnest(['portinfo', 'accgrp', 'portacct', 'policy', 'property', 'loccvg', 'address'])
               AS table_name
    FROM platform_objects
    WHERE kind = 'edm' AND name ILIKE '%EDM%' AND name ILIKE '%Quarterly%' AND name NOT ILIKE '%USIF%'
)
SELECT db_name, table_name, count(records.table_name) AS row_count
FROM chosen LEFT JOIN records USING (db_name, table_name)
GROUP BY ALL
