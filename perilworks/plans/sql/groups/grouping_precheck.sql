-- uses: group_rows, analysis_rows
WITH items AS (
    SELECT DISTINCT configuration_id, row_num, group_name, item, list_position(items, item) AS place
    FROM (SELECT *, unnest(items) AS item FROM group_rows WHERE group_name IS NOT NULL)
), scopes AS (
    SELECT configuration_id, name AS item, arg_max(db_name, row_num) AS db_name
    FROM analysis_rows a
    WHERE NOT EXISTS (FROM group_rows g
                      WHERE g.configuration_id = a.configuration_id AND g.group_name = a.name)
    GROUP BY 1, 2
), resolved AS (
    SELECT configuration_id, row_num, group_name, item, place,
           count(analysis_id) AS candidates, min(analysis_id) AS member
    FROM items LEFT JOIN scopes USING (configuration_id, item)
    LEFT JOIN analyses ON analysis_name = item AND (db_name IS NULL OR db_name = edm_name)
    GROUP BY ALL
)
SELECT configuration_id, row_num, group_name,
       coalesce(list(member ORDER BY place) FILTER (candidates = 1), []) AS member_ids,
       coalesce(list(item ORDER BY place) FILTER (candidates = 0), []) AS missing_items,
       coalesce(list(item ORDER BY place) FILTER (candidates > 1), []) AS ambiguous_items,
       CASE WHEN max(candidates) > 1 THEN 'AMBIGUOUS' WHEN max(candidates) = 0 THEN 'NO_MEMBERS'
            WHEN min(candidates) = 0 THEN 'WARNING' ELSE 'READY' END AS verdict,
       group_name IN (SELECT analysis_name FROM analyses) AS already_exists
FROM resolved
GROUP BY configuration_id, row_num, group_name
