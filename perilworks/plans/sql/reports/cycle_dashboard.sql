-- uses: step_runs
WITH steps AS (
    SELECT s.*, r.status, s.batch_id IS NOT NULL AND batch_status = 'ACTIVE' AS is_active,
           s.step_id IN (SELECT step_id FROM step_runs WHERE status = 'COMPLETED') AS ever_completed,
           (SELECT count(*) FROM jobs j WHERE j.batch_id = s.batch_id AND skipped IS NOT TRUE
            AND j.status IN ('SUBMITTED', 'QUEUED', 'PENDING', 'RUNNING', 'ERROR')) AS open_count
    FROM cycle_steps s LEFT JOIN step_runs r ON r.step_id = s.step_id AND is_latest
)
SELECT cycle_id, max(cycle_name) AS cycle_name, max(cycle_status) AS cycle_status,
       row_number() OVER (ORDER BY max(steps.cycle_status) IS DISTINCT FROM 'ACTIVE',
                          max(cycle_created_ts) DESC NULLS LAST, cycle_id DESC) AS list_position,
       list_position = 1 AS is_current, count(*) AS total_steps,
       count(*) FILTER (ever_completed) AS ever_completed_steps,
       count(*) FILTER (status = 'COMPLETED') AS completed_steps,
       count(*) FILTER (status = 'ACTIVE') AS running_steps,
       count(*) FILTER (status = 'FAILED') AS failed_steps,
       count(*) FILTER (status = 'SKIPPED') AS skipped_steps,
       count(*) FILTER (status IS NULL) AS not_started_steps,
       count(batch_id) AS batch_count, count(*) FILTER (is_active) AS active_batches,
       coalesce(sum(open_count) FILTER (is_active), 0)::BIGINT AS open_jobs
FROM steps
GROUP BY cycle_id
