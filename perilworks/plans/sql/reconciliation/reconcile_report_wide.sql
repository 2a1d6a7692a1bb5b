-- uses: reconciled_figures
SELECT check_name, name, split_part(name, '_', 1) AS peril, starts_with(name, 'USFL_') AS is_flood,
       max(difference) FILTER (attribute = 'policy_count') AS policy_count_diff,
       max(difference) FILTER (attribute = 'policy_premium') AS policy_premium_diff,
       max(difference) FILTER (attribute = 'attachment_point') AS attachment_point_diff,
       max(difference) FILTER (attribute = 'policy_deductible') AS policy_deductible_diff,
       max(difference) FILTER (attribute = 'policy_limit') AS policy_limit_diff,
       max(difference) FILTER (attribute = 'policy_sublimit') AS policy_sublimit_diff,
       max(difference) FILTER (attribute = 'location_count') AS location_count_diff,
       max(difference) FILTER (attribute = 'replacement_value') AS replacement_value_diff,
       max(difference) FILTER (attribute = 'location_limit') AS location_limit_diff,
       max(difference) FILTER (attribute = 'location_deductible') AS location_deductible_diff,
       if(count(*) FILTER (difference <> 0) = 0, 'MATCH', 'MISMATCH') AS status,
       count(*) FILTER (f.status = 'MISSING') AS missing_count
FROM reconciled_figures f
GROUP BY check_name, name
