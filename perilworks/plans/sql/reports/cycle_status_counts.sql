-- uses: step_runs
SELECT *, count(*) AS item_count
FROM (SELECT s.cycle_id, 'STEP' AS level, coalesce(status, 'NOT_STARTED') AS status
      FROM cycle_steps s LEFT JOIN step_runs r ON r.step_id = s.step_id AND is_latest
      UNION ALL
      SELECT cycle_id, 'BATCH', batch_status FROM cycle_steps WHERE batch_id IS NOT NULL
      UNION ALL
      SELECT cycle_id, 'JOB', if(skipped, 'SKIPPED', status)
      FROM jobs JOIN cycle_steps USING (batch_id))
GROUP BY cycle_id, level, status
