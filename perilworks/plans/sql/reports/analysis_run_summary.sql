-- uses: newest_polls
WITH requests AS (
    SELECT *, coalesce(config_data ->> 'Analysis Profile', 'N/A') AS full_profile,
           coalesce(nullif(array_to_string(
               [nullif(config_data ->> ('Reinsurance Treaty ' || n), '') FOR n IN range(1, 6)], ', '),
               ''), 'None') AS all_treaties,
           [if(regexp_matches(t, 'T.*(Z|[+-]\d\d(:?\d\d)?)$'), epoch_us(try_cast(t AS TIMESTAMPTZ)), NULL)
            FOR t IN [tracking_data ->> 'startedAt', tracking_data ->> 'endedAt']] AS instants
    FROM jobs LEFT JOIN newest_polls USING (job_id)
    WHERE skipped IS NOT TRUE
      AND batch_id IN (SELECT batch_id FROM cycle_steps WHERE batch_type = 'Analysis')
)
SELECT job_id, batch_id, coalesce(config_data ->> 'Analysis Name', 'N/A') AS analysis_name,
       coalesce(config_data ->> 'Portfolio', 'N/A') AS portfolio,
       coalesce(config_data ->> 'Database', 'N/A') AS db_name,
       if(length(full_profile) > 30, full_profile[:30] || '...', full_profile) AS profile,
       if(length(all_treaties) > 30, all_treaties[:30] || '...', all_treaties) AS treaties,
       coalesce(job_status, 'N/A') AS polled_status, coalesce(progress, 0) AS progress,
       (instants[2] - instants[1]) / 6e7 AS duration_minutes
FROM requests
