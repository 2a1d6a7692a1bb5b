-- uses: known_pairs, paired_losses, roughly_different
WITH records AS (
    SELECT *, p IS NOT NULL AND dense_rank() OVER (
                  PARTITION BY configuration_id, pair_row, perspective, p IS NULL
                  ORDER BY event_id) <= 500 AS chosen
    FROM paired_losses
    LEFT JOIN roughly_different USING (configuration_id, pair_row, perspective, endpoint, record_key)
    WHERE endpoint = 'plt' AND event_id IS NOT NULL
)
SELECT configuration_id, pair_row, perspective, count(DISTINCT event_id) FILTER (chosen) AS sampled,
       count(*) FILTER (chosen AND t IS NULL) AS missing_count,
       count(*) FILTER (chosen AND differs) AS different_count,
       if(sampled = 0, least(count(DISTINCT event_id), 500), 0) AS extra_count,
       missing_count + different_count + extra_count = 0 AS passed
FROM (SELECT configuration_id, pair_row, unnest(['GR', 'GU', 'RL']) AS perspective
      FROM known_pairs WHERE prod.settings.engine_type = 'HD')
LEFT JOIN records USING (configuration_id, pair_row, perspective)
GROUP BY configuration_id, pair_row, perspective
