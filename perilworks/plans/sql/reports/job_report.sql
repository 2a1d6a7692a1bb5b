SELECT j.job_id, j.batch_id,
       CASE WHEN j.status IS NULL OR j.skipped AND j.status IN ('CANCEL_REQUESTED', 'CANCELLING') THEN NULL
            WHEN j.skipped THEN 'SKIPPED'
            WHEN j.status = 'INITIATED' THEN 'UNSUBMITTED'
            WHEN j.status IN ('FINISHED', 'FAILED', 'CANCELLED', 'ERROR') THEN j.status
            ELSE 'ACTIVE' END AS report_status,
       CASE WHEN report_status = 'UNSUBMITTED'
                THEN epoch_us(TIMESTAMP '2025-10-15') - epoch_us(j.created_ts)
            WHEN report_status = 'ACTIVE'
                THEN epoch_us(TIMESTAMP '2025-10-15') - epoch_us(j.submitted_ts)
            WHEN report_status IN ('SKIPPED', 'ERROR')
                THEN epoch_us(j.updated_ts) - epoch_us(j.created_ts)
            WHEN report_status IS NOT NULL
                THEN epoch_us(j.completed_ts) - epoch_us(j.submitted_ts) END / 3.6e9 AS age_hours,
       MAP {'UNSUBMITTED': 'SUBMIT', 'ACTIVE': 'TRACK', 'FINISHED': 'NONE', 'FAILED': 'RESUBMIT_OR_SKIP',
            'CANCELLED': 'SKIP_OR_RESUBMIT', 'ERROR': 'RESUBMIT_OR_SKIP',
            'SKIPPED': 'RECONCILE'}[report_status] AS next_action,
       report_status NOT IN ('UNSUBMITTED', 'ACTIVE') AS is_terminal,
       coalesce(report_status = 'FINISHED', false) AS is_successful,
       coalesce(j.status IN ('FAILED', 'CANCELLED', 'ERROR'), false) AS needs_attention,
       p.status AS parent_status
FROM jobs j LEFT JOIN jobs p ON p.job_id = j.parent_job_id
