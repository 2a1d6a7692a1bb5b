WITH chosen AS (
    SELECT job_id, batch_id, status, batch_status, count(analysis_id) AS matches,
           min(analysis_id) AS oldest
    FROM jobs JOIN cycle_steps USING (batch_id)
    LEFT JOIN analyses
        ON analysis_name = (config_data ->> if(batch_type = 'Analysis', 'Analysis Name', 'Group_Name'))
        AND (batch_type <> 'Analysis' OR edm_name = (config_data ->> 'Database'))
    WHERE skipped IS NOT TRUE AND cycle_status = 'ACTIVE'
      AND batch_type IN ('Analysis', 'Grouping', 'Grouping Rollup')
    GROUP BY ALL
), decided AS (
    SELECT *, CASE WHEN status IN ('SUBMITTED', 'QUEUED', 'PENDING', 'RUNNING') THEN 'WAIT'
                   WHEN matches > 0 THEN 'REPLACE' ELSE 'CREATE' END AS action,
           if(action = 'REPLACE', oldest, NULL) AS deleted_analysis_id,
           action <> 'WAIT' AND status IS DISTINCT FROM 'INITIATED' AS is_replaced
    FROM chosen
)
SELECT job_id, batch_id, matches, action, deleted_analysis_id,
       (SELECT count(*) FROM losses WHERE analysis_id = deleted_analysis_id) AS loss_rows,
       if(is_replaced, (SELECT max(job_id) FROM jobs)
                       + count(*) FILTER (is_replaced) OVER (ORDER BY job_id), NULL) AS new_job_id,
       if(bool_or(action <> 'WAIT') OVER (PARTITION BY batch_id), 'ACTIVE', batch_status)
           AS batch_status
FROM decided
