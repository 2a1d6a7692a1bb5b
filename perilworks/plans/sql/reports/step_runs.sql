SELECT step_id, cycle_id, stage_num, step_num, step_name, place, run.*,
       row_number() OVER (PARTITION BY step_id ORDER BY run.run_num DESC, place DESC) = 1 AS is_latest
FROM (SELECT *, unnest(runs) AS run, generate_subscripts(runs, 1) AS place FROM cycle_steps)
