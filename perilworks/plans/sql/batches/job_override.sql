WITH latest AS (
    SELECT * REPLACE (upper(rtrim(action)) AS action),
           regexp_matches(coalesce(reason, ''), '\S') AS has_reason
    FROM override_requests QUALIFY request_id = max(request_id) OVER (PARTITION BY job_id)
), judged AS (
    SELECT job_id, batch_id, job_configuration_id, request_id,
           CASE WHEN batch_id IS NULL THEN 'UNKNOWN_JOB'
                WHEN skipped THEN 'ALREADY_SKIPPED'
                WHEN coalesce(action, '') NOT IN ('RESUBMIT', 'SKIP') THEN 'UNKNOWN_ACTION'
                WHEN action = 'RESUBMIT' AND latest.config_data IS NULL THEN 'RESUBMITTED'
                WHEN action = 'RESUBMIT' AND json_type(latest.config_data) <> 'OBJECT'
                    THEN 'NO_JSON_OBJECT'
                WHEN NOT has_reason THEN 'NO_REASON'
                WHEN action = 'SKIP' THEN 'SKIPPED' ELSE 'OVERRIDDEN' END AS outcome,
           reason, latest.config_data
    FROM latest LEFT JOIN jobs USING (job_id)
), accepted AS (
    SELECT job_id, row_number() OVER (ORDER BY outcome, job_id) AS number
    FROM judged WHERE outcome IN ('OVERRIDDEN', 'RESUBMITTED')
)
SELECT judged.*, (SELECT max(job_id) FROM jobs) + number AS new_job_id,
       if(outcome = 'OVERRIDDEN', (SELECT max(job_configuration_id) FROM jobs) + number, NULL)
           AS new_configuration_id
FROM judged LEFT JOIN accepted USING (job_id)
