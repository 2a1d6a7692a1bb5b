-- uses: newest_polls
WITH merged AS (
    SELECT *, coalesce(skipped IS NOT TRUE AND job_status <> status
                       AND status IN ('SUBMITTED', 'QUEUED', 'PENDING', 'RUNNING', 'ERROR')
                       AND batch_id IN (SELECT batch_id FROM cycle_steps
                                        WHERE batch_status = 'ACTIVE' AND cycle_status = 'ACTIVE'),
                       false) AS changed
    FROM jobs LEFT JOIN newest_polls USING (job_id)
)
SELECT job_id, batch_id, status AS old_status, if(changed, job_status, status) AS status,
       if(changed AND job_status IN ('FINISHED', 'FAILED', 'CANCELLED'), tracked_ts, completed_ts)
           AS completed_ts,
       if(changed, tracked_ts, updated_ts) AS updated_ts, changed
FROM merged
