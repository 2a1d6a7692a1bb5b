-- uses: grouping_precheck, rated_analyses
WITH members AS (
    SELECT *, count(DISTINCT scheme)
                  OVER (PARTITION BY configuration_id, row_num, own_peril, own_region) AS schemes
    FROM (SELECT *, unnest(member_ids) AS analysis_id FROM grouping_precheck)
    JOIN rated_analyses USING (analysis_id)
)
SELECT configuration_id, row_num, group_name, list_sort(list_distinct(list(scheme))) AS scheme_ids,
       coalesce(sum(len(regions)), 0)::BIGINT AS region_count,
       coalesce(bool_or(settings.analysis_framework = 'PLT'
                        OR list_contains([r.framework FOR r IN regions], 'PLT')), false) AS has_plt,
       max(schemes) > 1 AS mixed_rates, region_count > 0 AND (has_plt OR mixed_rates) AS needed
FROM members
GROUP BY configuration_id, row_num, group_name
