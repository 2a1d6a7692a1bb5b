-- uses: known_pairs
SELECT configuration_id, pair_row, perspective,
       coalesce([s FOR s IN prod.stats IF s.perspective = perspective], []) AS p,
       coalesce([s FOR s IN test.stats IF s.perspective = perspective], []) AS t
FROM (SELECT *, unnest(['GR', 'GU', 'RL']) AS perspective FROM known_pairs)
