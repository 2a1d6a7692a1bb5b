SELECT job_configuration_id, batch_id, count(*) FILTER (live) AS total_jobs,
       count(*) FILTER (live AND status = 'INITIATED') AS unsubmitted_jobs,
       count(*) FILTER (live AND status = 'FINISHED') AS finished_jobs,
       count(*) FILTER (live AND status = 'FAILED') AS failed_jobs,
       count(*) FILTER (live AND status = 'CANCELLED') AS cancelled_jobs,
       count(*) FILTER (live AND status = 'ERROR') AS error_jobs,
       count(*) FILTER (skipped AND override_configuration_id IS NULL) AS skipped_jobs,
       if(bool_or(config_skipped), 'SKIPPED',
          if(finished_jobs > 0, 'FULFILLED', 'UNFULFILLED')) AS report_status,
       if(total_jobs = 0, 0, floor(10000 * finished_jobs / total_jobs + 0.5) / 100) AS progress_percent
FROM (SELECT *, skipped IS NOT TRUE AS live FROM jobs)
GROUP BY job_configuration_id, batch_id
