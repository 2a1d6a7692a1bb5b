WITH RECURSIVE family AS (
    SELECT job_id, job_id AS root_job_id, 0 AS depth, 0 AS config_changes, job_configuration_id, status
    FROM jobs j
    WHERE NOT EXISTS (FROM jobs p WHERE p.job_id = j.parent_job_id AND p.job_id < j.job_id)
    UNION ALL
    SELECT j.job_id, root_job_id, depth + 1,
           config_changes + (j.job_configuration_id <> p.job_configuration_id)::INT,
           j.job_configuration_id, j.status
    FROM family p JOIN jobs j ON j.parent_job_id = p.job_id AND p.job_id < j.job_id
)
SELECT job_id, root_job_id, depth, config_changes, count(*) OVER tree AS family_size,
       max(job_id) OVER tree AS latest_job_id, arg_max_null(status, job_id) OVER tree AS latest_status
FROM family
WINDOW tree AS (PARTITION BY root_job_id)
