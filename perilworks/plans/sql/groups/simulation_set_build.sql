-- uses: grouping_precheck, simulation_set_need, simulation_set_regions
WITH kept AS (
    SELECT *
    FROM (SELECT configuration_id, row_num, unnest(member_ids) AS analysis_id,
                 generate_subscripts(member_ids, 1) AS member
          FROM grouping_precheck JOIN simulation_set_need USING (configuration_id, row_num)
          WHERE needed)
    JOIN simulation_set_regions USING (analysis_id)
    QUALIFY row_number() OVER (
        PARTITION BY configuration_id, row_num, engine_version, model_region_code, peril_code,
                     region_code, framework = 'PLT', if(framework = 'PLT', set_id, 0)
        ORDER BY member, position) = 1
)
SELECT configuration_id, row_num, model_region_code, peril_code, region_code, model_version,
       scheme_id, set_id, periods,
       string_agg(DISTINCT engine_version, ',' ORDER BY engine_version DESC) AS engine_versions
FROM kept
GROUP BY ALL
