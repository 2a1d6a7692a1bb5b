SELECT result_set, upper(rtrim(product_group)) AS product_group, 'Quarter''s end; -- check' AS label,
       count(*) AS location_count, sum(policy_premium) AS policy_premium,
       sum(policy_limit) AS policy_limit
FROM (SELECT *, unnest([1, 2]) AS result_set, unnest([hu_modeled, eq_modeled]) AS modeled
      FROM exposures) e
JOIN product_groups g ON upper(rtrim(g.product_group_roe)) = upper(rtrim(e.product_group_roe))
WHERE date_value = '202509' AND upper(rtrim(state)) IN ('PR', 'VI') AND upper(rtrim(modeled)) = 'Y'
GROUP BY 1, 2
