-- uses: association_buildings, numbered_buildings
WITH policies AS (
    SELECT date_value,
           CASE WHEN blanket AND separate = 'N' THEN max(blanket_combined_limit)
                WHEN blanket AND separate = 'Y'
                    THEN max(blanket_building_limit) + max(blanket_content_limit)
                WHEN coalesce(limit_type, '') = '' THEN sum(policy_limit)
                ELSE 0 END AS limits,
           if(sub_type = 'POLICY LEVEL PER OCCURRENCE', max(sublimit), 0) AS sublimits,
           if(fl_deductible > 0 AND ded_type = 'PER OCCURRENCE', fl_deductible, 0) AS deductibles
    FROM numbered_buildings
    WHERE product = 'FB'
    GROUP BY date_value, upper(rtrim(product_group_roe)), upper(rtrim(association_acct_num)),
             limit_type, blanket, separate, ded_type, fl_deductible, sub_type
)
SELECT date_value, 'USFL_COMMERCIAL' AS exposure_group,
       count(DISTINCT upper(rtrim(association_name))) AS policy_count,
       sum(policy_premium) AS policy_premium, 0.00 AS attachment_point,
       (SELECT sum(deductibles) FROM policies WHERE date_value = b.date_value) AS policy_deductible,
       (SELECT sum(limits) FROM policies WHERE date_value = b.date_value) AS policy_limit,
       (SELECT sum(sublimits) FROM policies WHERE date_value = b.date_value) AS policy_sublimit,
       count(*) AS location_count, sum(value_a + value_b + value_c + value_d) AS replacement_value,
       sum(la + fl_limit_b + lc + fl_limit_d + combined) AS location_limit,
       sum(if(bare, fl_deductible, fl_ded_a + fl_ded_b + fl_ded_c + fl_ded_d)) AS location_deductible
FROM association_buildings b
WHERE product = 'FB'
GROUP BY date_value
