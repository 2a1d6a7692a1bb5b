WITH RECURSIVE configurations AS (
    SELECT job_configuration_id, min(batch_id) AS batch_id, min(config_data) AS config_data,
           bool_or(config_skipped) IS TRUE AS skipped,
           count(*) FILTER (jobs.skipped IS NOT TRUE
               AND coalesce(status, '') NOT IN ('FINISHED', 'FAILED', 'CANCELLED')) AS open_jobs,
           max(override_configuration_id) AS replaced_by, max(parent_configuration_id) AS parent
    FROM jobs GROUP BY 1
), walks AS (
    SELECT job_configuration_id, job_configuration_id AS reached, parent, 0 AS steps
    FROM configurations
    UNION ALL
    SELECT w.job_configuration_id, c.job_configuration_id, c.parent, steps + 1
    FROM walks w JOIN configurations c ON c.job_configuration_id = w.parent AND w.parent < reached
)
SELECT * EXCLUDE (parent)
FROM configurations
JOIN (SELECT job_configuration_id, max(steps) AS overrides, min(reached) AS original_id
      FROM walks GROUP BY 1) USING (job_configuration_id)
