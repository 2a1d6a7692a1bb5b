WITH targets AS (
    SELECT batch_id, arg_min(config_data ->> 'rdm_name', job_id) AS rdm_name,
           flatten(list(config_data ->> '$.analysis_names[*]')) AS expected
    FROM jobs
    WHERE batch_id IN (SELECT batch_id FROM cycle_steps WHERE batch_type = 'Export to RDM')
    GROUP BY batch_id
), names AS (
    SELECT batch_id, unnest(expected) AS name FROM targets
    UNION SELECT batch_id, analysis_name FROM targets JOIN analyses USING (rdm_name)
)
SELECT batch_id, name, t.rdm_name,
       CASE WHEN count(analysis_id) = 0 THEN 'MISSING'
            WHEN bool_or(list_contains(expected, name)) THEN 'MATCHED' ELSE 'EXTRA' END AS status,
       count(analysis_id) AS copies, bool_or(is_group) AS is_group
FROM names JOIN targets t USING (batch_id)
LEFT JOIN analyses a ON a.rdm_name = t.rdm_name AND analysis_name = name
WHERE name IS NOT NULL AND t.rdm_name IS NOT NULL
GROUP BY batch_id, name, t.rdm_name
