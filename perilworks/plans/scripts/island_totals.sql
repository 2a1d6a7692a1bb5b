-- Totals of the island book by product group: first hurricane, then earthquake.
-- Parameters: TABLE names the working table; DATE_VALUE is the period; LABEL marks the output.

SELECT upper(rtrim(p.product_group)) AS product_group,
       :LABEL AS label,
       count(*) AS location_count,
       sum(e.policy_premium) AS policy_premium,
       sum(e.policy_limit) AS policy_limit
FROM IDENTIFIER(:TABLE) e
JOIN product_groups p ON upper(rtrim(p.product_group_roe)) = upper(rtrim(e.product_group_roe))
WHERE e.date_value = :DATE_VALUE
  AND upper(rtrim(e.state)) IN ('PR', 'VI')
  AND upper(rtrim(e.hu_modeled)) = 'Y'
GROUP BY 1;

SELECT upper(rtrim(p.product_group)) AS product_group,
       :LABEL AS label,
       count(*) AS location_count,
       sum(e.policy_premium) AS policy_premium,
       sum(e.policy_limit) AS policy_limit
FROM IDENTIFIER(:TABLE) e
JOIN product_groups p ON upper(rtrim(p.product_group_roe)) = upper(rtrim(e.product_group_roe))
WHERE e.date_value = :DATE_VALUE
  AND upper(rtrim(e.state)) IN ('PR', 'VI')
  AND upper(rtrim(e.eq_modeled)) = 'Y'
GROUP BY 1;
