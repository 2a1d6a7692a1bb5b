-- Every two values that a comparison holds against each other: numbers a and b, or texts x and y.
-- uses: paired_losses, paired_statistics, paired_curves
WITH statistics AS (
    SELECT configuration_id, pair_row, perspective, generate_subscripts(s.p, 1) - 1 AS place,
           unnest(s.p) AS p, unnest(s.t) AS t
    FROM paired_statistics s WHERE len(s.p) = len(s.t)
), records AS (
    SELECT configuration_id, pair_row, perspective, endpoint, record_key, to_json(p) AS p, to_json(t) AS t,
           unnest(['peril', 'region', 'position_value'] || if(endpoint = 'plt', ['weight'],
                  ['exp_value', 'oep_wuc', 'rate', 'source_id', 'std_dev_c', 'std_dev_i'])) AS field
    FROM paired_losses l WHERE l.p IS NOT NULL AND l.t IS NOT NULL
    UNION ALL
    SELECT configuration_id, pair_row, perspective, 'stats', place::VARCHAR, to_json(p), to_json(t),
           unnest(json_keys(to_json(p)))
    FROM statistics
)
SELECT * EXCLUDE (p, t, is_text),
       if(is_text, NULL, p ->> field)::DOUBLE AS a, if(is_text, NULL, t ->> field)::DOUBLE AS b,
       if(is_text, p ->> field, NULL) AS x, if(is_text, t ->> field, NULL) AS y
FROM (SELECT *, field IN ('peril', 'region', 'perspective', 'ep_type') AS is_text FROM records)
UNION ALL
SELECT configuration_id, pair_row, perspective, 'ep', ep_type || ':' || n, 'position_values',
       p.position_values[n], t.position_values[n], NULL, NULL
FROM (SELECT *, generate_subscripts(p.return_periods, 1) AS n FROM paired_curves
      WHERE p.return_periods IS NOT DISTINCT FROM t.return_periods)
WHERE n <= len(p.position_values) AND n <= len(t.position_values)
