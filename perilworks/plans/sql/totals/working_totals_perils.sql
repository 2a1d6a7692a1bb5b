-- uses: peril_exposures
WITH chosen AS (
    SELECT e.*, prefix, prefix LIKE 'US%' AND upper(rtrim(main_bu)) = 'CLAY' AS by_client,
           CASE WHEN prefix <> 'USHU' THEN ''
                WHEN upper(rtrim(flood_flag)) = 'Y' THEN '_FULL'
                WHEN upper(rtrim(flood_flag)) = 'N' THEN '_LEAK' END AS suffix,
           prefix IN ('USFF', 'USWF', 'USOW') OR suffix = '_LEAK' AS detailed
    FROM peril_exposures e
    JOIN (VALUES ('CBEQ', 'eq'), ('CBHU', 'hu'), ('USEQ', 'eq'), ('USFF', 'ff'), ('USWF', 'ff'),
                 ('USOW', 'th'), ('USHU', 'hu')) p(prefix, peril) USING (peril)
    WHERE upper(rtrim(modeled)) = 'Y'
      AND if(prefix LIKE 'CB%', upper(rtrim(state)) IN ('PR', 'VI'),
             upper(rtrim(state)) NOT IN ('PR', 'VI', 'GU'))
), labelled AS (
    SELECT *, client_name AS label FROM chosen WHERE by_client
    UNION ALL
    SELECT c.*, if(detailed AND upper(rtrim(product_group)) = 'VOL. HO (HIP)',
                   c.product_group_roe, product_group)
    FROM chosen c
    JOIN product_groups g ON upper(rtrim(g.product_group_roe)) = upper(rtrim(c.product_group_roe))
    WHERE NOT by_client AND NOT (detailed AND product_group IS NULL)
)
SELECT date_value, concat(prefix, '_', upper(rtrim(label)), suffix) AS exposure_group,
       count(*) AS location_count, sum(policy_premium) AS policy_premium,
       sum(policy_limit) AS policy_limit, sum(gross_exposed_limit) AS gross_exposed_limit,
       sum(value_a + value_b + value_c + value_d) AS replacement_value,
       sum(if(la = 0, limit_a, la) + if(lb = 0, limit_b, lb)
           + if(lc = 0, limit_c, lc) + if(ld = 0, limit_d, ld)) AS location_limit,
       sum(if(da + db + dc + dd = 0, on_site, da + db + dc + dd)) AS location_deductible
FROM labelled
WHERE suffix IS NOT NULL
GROUP BY ALL
