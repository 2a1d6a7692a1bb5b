WITH changes AS (
    SELECT tracking_id, job_id,
           lag(job_status) OVER (PARTITION BY job_id ORDER BY tracked_ts, tracking_id) AS old_status,
           job_status AS new_status, tracked_ts AS changed_ts
    FROM job_tracking
    WHERE tracked_ts IS NOT NULL
    QUALIFY old_status IS DISTINCT FROM new_status
)
SELECT *, (epoch_us(changed_ts) - lag(epoch_us(changed_ts))
              OVER (PARTITION BY job_id ORDER BY changed_ts, tracking_id)) / 1e6 AS seconds_in_old
FROM changes
