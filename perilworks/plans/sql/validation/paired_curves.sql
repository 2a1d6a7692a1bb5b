-- uses: known_pairs
WITH curves AS (
    SELECT configuration_id, pair_row, side, unnest(list) AS curve, generate_subscripts(list, 1) AS place
    FROM (SELECT *, unnest(['p', 't']) AS side, unnest([prod.ep_curves, test.ep_curves]) AS list
          FROM known_pairs)
)
SELECT configuration_id, pair_row, curve.perspective AS perspective, curve.ep_type AS ep_type,
       arg_max(curve, place) FILTER (side = 'p') AS p, arg_max(curve, place) FILTER (side = 't') AS t
FROM curves
WHERE curve.perspective IN ('GR', 'GU', 'RL') AND curve.ep_type IS NOT NULL
GROUP BY ALL
