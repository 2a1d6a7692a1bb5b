SELECT job_id, job_status, tracked_ts, tracking_id, tracking_data,
       try_cast(trunc(try_cast(tracking_data ->> 'progress' AS DOUBLE)) AS INT) AS progress,
       min(tracked_ts) OVER (PARTITION BY job_id) AS first_tracked_ts
FROM job_tracking
WHERE tracked_ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY tracked_ts DESC, tracking_id DESC) = 1
