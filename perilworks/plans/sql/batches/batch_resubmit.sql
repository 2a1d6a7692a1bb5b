-- uses: existing_entities
WITH live AS (
    SELECT job_id, batch_id, batch_type, status, kind, scoped, config_data ->> header AS name,
           config_data ->> 'Database' AS db_name
    FROM jobs JOIN cycle_steps USING (batch_id)
    LEFT JOIN (VALUES ('EDM Creation', 'edm', 'Database', false),
                      ('Portfolio Creation', 'portfolio', 'Portfolio', true),
                      ('Create Reinsurance Treaties', 'treaty', 'Treaty Name', true),
                      ('Analysis', 'analysis', 'Analysis Name', true),
                      ('Grouping', 'group', 'Group_Name', false),
                      ('Grouping Rollup', 'group', 'Group_Name', false))
         p(batch_type, kind, header, scoped) USING (batch_type)
    WHERE skipped IS NOT TRUE AND cycle_status = 'ACTIVE'
), decided AS (
    SELECT job_id, batch_id, batch_type,
           CASE WHEN status IN ('INITIATED', 'ERROR') THEN 'SUBMIT'
                WHEN status = 'FAILED' THEN 'RESUBMIT'
                WHEN coalesce(status, '') NOT IN ('FINISHED', 'CANCELLED') THEN NULL
                WHEN batch_type = 'Data Extraction' THEN 'RERUN'
                WHEN name IS NOT NULL AND (db_name IS NOT NULL OR NOT scoped) AND NOT EXISTS (
                    FROM existing_entities e WHERE e.kind = live.kind AND e.name = live.name
                    AND (e.db_name = live.db_name OR NOT scoped)) THEN 'ENTITY_MISSING' END AS action
    FROM live
)
SELECT *, if(action = 'SUBMIT', NULL,
             (SELECT max(job_id) FROM jobs)
             + count(*) FILTER (action <> 'SUBMIT') OVER (ORDER BY job_id)) AS new_job_id
FROM decided
WHERE action IS NOT NULL
