-- uses: peril_exposures
SELECT date_value, peril,
       if(g.product_group_roe IS NULL, 'UNMATCHED', upper(rtrim(product_group))) AS product_group,
       count(*) AS location_count, sum(policy_premium) AS policy_premium,
       sum(value_a + value_b + value_c + value_d) AS replacement_value
FROM peril_exposures e
LEFT JOIN product_groups g ON upper(rtrim(g.product_group_roe)) = upper(rtrim(e.product_group_roe))
WHERE upper(rtrim(modeled)) = 'Y'
GROUP BY 1, 2, 3
