-- uses: newest_polls
SELECT job_id, job_status, tracked_ts, tracking_id, progress,
       job_status IN ('FINISHED', 'FAILED', 'CANCELLED', 'ERROR') AS is_terminal, first_tracked_ts
FROM newest_polls
