SELECT cycle_id, count(job_id) AS total_jobs, count(*) FILTER (status = 'FINISHED') AS finished_jobs,
       count(*) FILTER (status = 'FAILED') AS failed_jobs,
       total_jobs - finished_jobs - failed_jobs AS other_jobs,
       coalesce(sum(json_array_length(config_data, 'items')), 0)::BIGINT AS item_count,
       coalesce(list(coalesce(config_data ->> 'Group_Name', 'N/A') ORDER BY job_id)
                    FILTER (status = 'FAILED'), []) AS failed_groups
FROM cycle_steps LEFT JOIN (FROM jobs WHERE skipped IS NOT TRUE) USING (batch_id)
WHERE batch_id IS NOT NULL AND batch_type IN ('Grouping', 'Grouping Rollup')
GROUP BY cycle_id
