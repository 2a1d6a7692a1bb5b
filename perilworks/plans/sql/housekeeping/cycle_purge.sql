WITH archived AS (
    FROM cycle_steps WHERE cycle_status = 'ARCHIVED'
), archived_jobs AS (
    FROM jobs WHERE batch_id IN (SELECT batch_id FROM archived)
), records(table_name, owner, deleted) AS (
    SELECT 'cycle_steps', cycle_id, cycle_status = 'ARCHIVED' FROM cycle_steps
    UNION ALL
    SELECT 'sheet_rows', configuration_id, configuration_id IN (
        SELECT configuration_id FROM archived
        EXCEPT SELECT configuration_id FROM cycle_steps WHERE cycle_status IS DISTINCT FROM 'ARCHIVED')
    FROM sheet_rows
    UNION ALL SELECT 'jobs', batch_id, job_id IN (SELECT job_id FROM archived_jobs) FROM jobs
    UNION ALL SELECT 'job_tracking', job_id, job_id IN (SELECT job_id FROM archived_jobs) FROM job_tracking
    UNION ALL SELECT unnest(['cycle_steps', 'sheet_rows', 'jobs', 'job_tracking']), NULL, NULL
)
SELECT table_name, count(owner) AS rows_before, count(*) FILTER (deleted) AS rows_deleted,
       rows_before - rows_deleted AS rows_after,
       count(DISTINCT owner) FILTER (deleted IS NOT TRUE) AS keys_after
FROM records
GROUP BY table_name
