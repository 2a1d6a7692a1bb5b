-- uses: group_rows, analysis_rows
WITH RECURSIVE edges AS (
    SELECT configuration_id, group_name, unnest(items) AS item, longest
    FROM (SELECT *, count(*) OVER (PARTITION BY configuration_id) AS longest FROM group_rows)
    WHERE group_name IS NOT NULL
), walks AS (
    SELECT configuration_id, group_name, item, 1 AS depth FROM edges
    UNION
    SELECT w.configuration_id, w.group_name, e.item, depth + 1
    FROM walks w JOIN edges e ON e.configuration_id = w.configuration_id AND e.group_name = w.item
    WHERE depth <= longest
)
SELECT configuration_id, group_name, item AS leaf, min(depth) AS depth,
       EXISTS (FROM analysis_rows a
               WHERE a.configuration_id = w.configuration_id AND a.name = w.item) AS is_analysis,
       EXISTS (FROM walks l WHERE l.configuration_id = w.configuration_id
               AND l.group_name = w.group_name AND l.item = w.group_name) AS is_circular
FROM walks w
WHERE NOT EXISTS (FROM group_rows g
                  WHERE g.configuration_id = w.configuration_id AND g.group_name = w.item)
GROUP BY configuration_id, group_name, item
