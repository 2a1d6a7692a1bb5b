WITH planned AS (
    SELECT configuration_id, row_num, cells ->> 'Analysis Profile' AS profile_name,
           cells ->> 'Event Rate' AS scheme_name
    FROM sheet_rows WHERE sheet = 'Analysis Table'
), profiles AS (
    SELECT name AS profile_name, nullif(peril_code, '') AS peril_code,
           nullif(model_region_code, '') AS model_region_code
    FROM platform_references WHERE kind = 'model_profile'
    QUALIFY reference_id = min(reference_id) OVER (PARTITION BY name)
)
SELECT configuration_id, row_num, profile_name, scheme_name, p.peril_code, p.model_region_code,
       count(s.name) AS named_schemes,
       count(s.name) FILTER ((p.peril_code IS NULL OR s.peril_code = p.peril_code) AND (
           p.model_region_code IS NULL OR s.model_region_code = p.model_region_code))
           AS fitting_schemes,
       if(fitting_schemes = 0, 'API-REF-003', NULL) AS code
FROM planned
LEFT JOIN profiles p USING (profile_name)
LEFT JOIN platform_references s ON s.kind = 'event_rate_scheme' AND s.name = scheme_name
WHERE profile_name IS NOT NULL AND scheme_name <> ''
GROUP BY 1, 2, 3, 4, 5, 6
