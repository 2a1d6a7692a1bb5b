-- uses: step_runs
WITH steps AS (
    SELECT cycle_id, stage_num, step_num FROM cycle_steps
    UNION SELECT cycle_id, 3, unnest([1, 2, 3, 4, 5, 6, 7, 8]) FROM cycle_steps
)
SELECT steps.*, s.step_name, if(len(runs) > 0, status, 'NOT_STARTED') AS last_status,
       run_num AS last_run, completed_ts AS last_completed_ts, coalesce(len(runs), 0) AS run_count,
       batch_type, batch_status
FROM steps
LEFT JOIN cycle_steps s USING (cycle_id, stage_num, step_num)
LEFT JOIN step_runs r ON r.step_id = s.step_id AND is_latest
