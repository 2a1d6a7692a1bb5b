SELECT jobs.* REPLACE (skipped IS TRUE AS skipped), batch_type, cycle_id
FROM jobs LEFT JOIN cycle_steps USING (batch_id)
