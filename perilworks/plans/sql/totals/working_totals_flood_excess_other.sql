SELECT date_value, 'USFL_EXCESS' AS exposure_group,
       count(DISTINCT upper(rtrim(association_name))) AS policy_count,
       sum(policy_premium) AS policy_premium, 0.00 AS attachment_point, 0.00 AS policy_deductible,
       sum(policy_limit) AS policy_limit, 0.00 AS policy_sublimit, count(*) AS location_count,
       sum(value_a + value_b + value_c + value_d) AS replacement_value,
       sum(fl_limit_a + fl_limit_b + fl_limit_c + fl_limit_d) AS location_limit,
       sum(fl_attachment_a + fl_attachment_c) AS location_deductible
FROM exposures
WHERE upper(rtrim(product_type)) IN ('EF', 'EG')
GROUP BY 1
UNION ALL
SELECT date_value,
       concat('USFL_OTHER_', if(upper(rtrim(qem_product_group)) = 'LENDER PLACED'
                                AND upper(rtrim(state)) IN ('PR', 'VI', 'GU'),
                                'OTHER_CB', upper(rtrim(qem_product_group)))),
       count(*), sum(policy_premium), sum(fl_attachment_a), sum(coalesce(fl_deductible, fl_ded_a)),
       sum(fl_modeled_tiv), 0.00, count(*),
       sum(value_a + value_b + value_c + value_d + fl_attachment_a),
       sum(fl_limit_a + fl_limit_b + fl_limit_c + fl_limit_d),
       sum(fl_ded_a + fl_ded_b + fl_ded_c + fl_ded_d)
FROM exposures
WHERE upper(rtrim(other_flood_ind)) = 'Y'
GROUP BY 1, 2
