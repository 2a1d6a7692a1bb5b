-- uses: group_rows
SELECT configuration_id, row_num, group_name, items,
       len([item FOR item IN items IF list_contains(names, item)])::INT AS group_items,
       if(group_items > 0, 'ROLLUP', 'ANALYSIS_ONLY') AS kind
FROM (SELECT *, list(group_name) OVER (PARTITION BY configuration_id) AS names FROM group_rows)
WHERE len(items) > 0
