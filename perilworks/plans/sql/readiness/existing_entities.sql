SELECT kind, if(kind IN ('portfolio', 'treaty'), db_name, NULL) AS db_name, name FROM platform_objects
UNION ALL SELECT 'analysis', edm_name, analysis_name FROM analyses
UNION ALL SELECT 'group', NULL, analysis_name FROM analyses
UNION ALL SELECT 'rdm', NULL, rdm_name FROM analyses
