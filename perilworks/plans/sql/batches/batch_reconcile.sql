WITH configurations AS (
    SELECT batch_id, count(*) AS configs, count(*) FILTER (live) AS live_configs,
           count(*) FILTER (live AND done) AS fulfilled,
           list(id ORDER BY id) FILTER (live AND NOT done) AS unfulfilled
    FROM (SELECT batch_id, job_configuration_id AS id, bool_or(config_skipped) IS NOT TRUE AS live,
                 bool_or(status = 'FINISHED') IS TRUE AS done
          FROM jobs GROUP BY 1, 2)
    GROUP BY batch_id
), labelled AS (
    SELECT batch_id, list(label) AS labels, list(label) FILTER (label <> 'SKIPPED') AS live,
           list(job_id ORDER BY job_id) FILTER (label = 'FAILED') AS failed
    FROM (SELECT *, if(skipped, 'SKIPPED', coalesce(status, 'UNKNOWN')) AS label FROM jobs)
    GROUP BY batch_id
)
SELECT step_id, batch_id, batch_status AS old_status,
       CASE WHEN live IS NULL THEN if(live_configs > 0, 'ACTIVE', 'COMPLETED')
            WHEN NOT list_has_all(['FINISHED', 'FAILED', 'CANCELLED', 'ERROR'], live) THEN 'ACTIVE'
            WHEN list_has_all(['CANCELLED'], live) THEN 'CANCELLED'
            WHEN list_contains(live, 'ERROR') THEN 'ERROR'
            WHEN list_contains(live, 'FAILED') THEN 'FAILED'
            WHEN live_configs > 0 AND unfulfilled IS NULL THEN 'COMPLETED' ELSE 'ACTIVE' END AS result,
       coalesce(configs, 0) AS total_configs, coalesce(fulfilled, 0) AS fulfilled_configs,
       coalesce(len(labels), 0) AS total_jobs, coalesce(len(live), 0) AS live_jobs,
       coalesce(unfulfilled, []) AS unfulfilled_config_ids, coalesce(failed, []) AS failed_job_ids,
       coalesce(list_sort([e.key || '=' || e.value FOR e IN map_entries(list_histogram(labels))]), [])
           AS status_counts
FROM cycle_steps LEFT JOIN configurations USING (batch_id) LEFT JOIN labelled USING (batch_id)
WHERE batch_id IS NOT NULL
