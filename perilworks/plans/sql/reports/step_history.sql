-- uses: step_runs
SELECT cycle_id,
       row_number() OVER (PARTITION BY cycle_id
           ORDER BY started_ts DESC NULLS LAST, stage_num DESC, step_num DESC, place DESC) AS recency,
       stage_num, step_num, step_name, run_num, status, started_ts, started_by,
       (epoch_us(completed_ts) - epoch_us(started_ts)) / 1e6 AS duration_seconds
FROM step_runs
