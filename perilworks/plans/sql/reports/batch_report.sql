-- uses: job_report, job_config_report
WITH counted AS (
    SELECT step_id, batch_id, count(job_configuration_id) AS total_configs,
           count(*) FILTER (report_status = 'FULFILLED') AS fulfilled_configs,
           count(*) FILTER (report_status = 'UNFULFILLED') AS unfulfilled_configs,
           coalesce(sum(COLUMNS(['total_jobs', 'finished_jobs', 'failed_jobs', 'error_jobs'])), 0)::BIGINT
    FROM cycle_steps LEFT JOIN job_config_report USING (batch_id)
    WHERE batch_id IS NOT NULL
    GROUP BY step_id, batch_id
)
SELECT c.*,
       CASE WHEN total_jobs = 0 THEN coalesce(
                MAP {'INITIATED': 'UNSUBMITTED', 'ACTIVE': 'IN-PROGRESS'}[batch_status], batch_status)
            WHEN fulfilled_configs + unfulfilled_configs = 0 THEN 'SKIPPED'
            WHEN unfulfilled_configs = 0 THEN 'COMPLETED'
            WHEN c.batch_id NOT IN (SELECT batch_id FROM job_report WHERE report_status <> 'UNSUBMITTED')
                THEN 'UNSUBMITTED'
            WHEN error_jobs > 0 THEN 'ERROR' WHEN failed_jobs > 0 THEN 'FAILED'
            ELSE 'IN-PROGRESS' END AS reporting_status,
       if(fulfilled_configs = 0, 0,
          floor(10000 * fulfilled_configs / (fulfilled_configs + unfulfilled_configs) + 0.5) / 100)
           AS completion_percent,
       coalesce(MAP {'INITIATED': 'Submit Batch',
                     'ACTIVE': if(unfulfilled_configs > 0, 'Track Jobs', 'Recon Batch'),
                     'FAILED': 'Review Failed Jobs', 'ERROR': 'Review Failed Jobs',
                     'COMPLETED': 'Proceed to Next Step'}[batch_status],
                'No Action Required') AS recommended_action,
       CASE WHEN batch_status = 'INITIATED'
                THEN epoch_us(TIMESTAMP '2025-10-15') - epoch_us(batch_created_ts)
            WHEN batch_status = 'ACTIVE'
                THEN epoch_us(TIMESTAMP '2025-10-15') - epoch_us(batch_submitted_ts)
            WHEN batch_status IN ('COMPLETED', 'FAILED', 'CANCELLED')
                THEN epoch_us(batch_completed_ts) - epoch_us(batch_submitted_ts) END / 3.6e9 AS age_hours
FROM counted c JOIN cycle_steps USING (step_id)
