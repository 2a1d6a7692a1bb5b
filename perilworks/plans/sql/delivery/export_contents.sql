SELECT rdm_name, is_group, analysis_name, analysis_id, edm_name, settings.peril AS peril,
       settings.region AS region,
       row_number() OVER (PARTITION BY rdm_name ORDER BY is_group, analysis_name, analysis_id) AS position
FROM analyses
WHERE rdm_name IS NOT NULL
