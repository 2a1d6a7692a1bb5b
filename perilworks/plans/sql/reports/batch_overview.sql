SELECT step_id, cycle_id, cycle_status, configuration_id, batch_id, batch_type, batch_status,
       batch_created_ts, batch_submitted_ts, batch_completed_ts, cycle_name, stage_name, step_name,
       count(DISTINCT job_configuration_id)
           - count(DISTINCT job_configuration_id) FILTER (config_skipped) AS active_configs,
       count(DISTINCT job_configuration_id) FILTER (config_skipped) AS skipped_configs,
       count(job_id) AS all_jobs, count(job_id) FILTER (skipped) AS skipped_jobs,
       count(job_id) FILTER (live AND status = 'INITIATED') AS unsubmitted_jobs,
       count(job_id) FILTER (live AND status = 'CANCELLED') AS cancelled_jobs,
       count(job_id) FILTER (live AND status IS DISTINCT FROM 'FINISHED') AS unfinished_jobs
FROM cycle_steps LEFT JOIN (SELECT *, skipped IS NOT TRUE AS live FROM jobs) USING (batch_id)
WHERE batch_id IS NOT NULL
GROUP BY ALL
