WITH periods AS (
    SELECT date_value, lag(date_value) OVER (ORDER BY date_value) AS earlier
    FROM (SELECT DISTINCT date_value FROM exposures)
), texts AS (
    -- Adding 0 turns -0.0, which equals 0.0 but is spelled otherwise, into 0.0.
    SELECT upper(rtrim(COLUMNS(*)::VARCHAR))
    FROM (SELECT * REPLACE (latitude + 0 AS latitude, longitude + 0 AS longitude,
                            floor_area + 0 AS floor_area) FROM exposures)
    WHERE location_id IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY date_value, upper(rtrim(location_id))) = 1
), cells AS (
    FROM texts UNPIVOT INCLUDE NULLS (cell FOR field IN (COLUMNS(* EXCLUDE (date_value, location_id))))
), edits AS (
    SELECT p.date_value, n.location_id, list(n.field ORDER BY n.field) AS fields
    FROM periods p
    JOIN cells n ON n.date_value = p.date_value
    JOIN cells b ON b.date_value = p.earlier AND b.location_id = n.location_id AND b.field = n.field
    WHERE n.cell IS DISTINCT FROM b.cell
    GROUP BY ALL
), locations AS (
    SELECT p.date_value, upper(rtrim(location_id)) AS location_id,
           count(*) FILTER (e.date_value = p.date_value) AS rows_now,
           count(*) FILTER (e.date_value = p.earlier) AS rows_before,
           sum(if(e.date_value = p.date_value, 1, -1)
               * coalesce(list_sum([value_a, value_b, value_c, value_d]), 0)) AS value_change
    FROM periods p JOIN exposures e ON e.date_value IN (p.date_value, p.earlier)
    WHERE earlier IS NOT NULL AND location_id IS NOT NULL
    GROUP BY 1, 2
)
SELECT date_value, location_id,
       CASE WHEN rows_before = 0 THEN 'ADDED' WHEN rows_now = 0 THEN 'DROPPED'
            WHEN rows_before + rows_now > 2 THEN 'REPEATED'
            WHEN edits.fields IS NOT NULL THEN 'CHANGED' END AS finding,
       if(finding = 'CHANGED', edits.fields, []) AS fields, value_change
FROM locations LEFT JOIN edits USING (date_value, location_id)
WHERE finding IS NOT NULL
