SELECT job_id, batch_id, workflow_id, status, submitted_ts
FROM jobs JOIN cycle_steps USING (batch_id)
WHERE batch_status = 'ACTIVE' AND cycle_status = 'ACTIVE' AND skipped IS NOT TRUE
  AND status IN ('SUBMITTED', 'QUEUED', 'PENDING', 'RUNNING', 'ERROR')
