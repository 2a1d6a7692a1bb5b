-- uses: paired_curves, disagreements
WITH points AS (
    SELECT configuration_id, pair_row, perspective, regexp_replace(record_key, ':\d+$', '') AS ep_type,
           list_sort(list(regexp_extract(record_key, '\d+$')::INT)) AS found
    FROM disagreements WHERE endpoint = 'ep' GROUP BY ALL
)
SELECT configuration_id, pair_row, perspective, ep_type,
       CASE WHEN t IS NULL THEN 'MISSING_IN_TEST' WHEN p IS NULL THEN 'EXTRA_IN_TEST'
            WHEN coalesce(p.return_periods, []) IS DISTINCT FROM coalesce(t.return_periods, [])
                THEN 'RETURN_PERIODS'
            WHEN len(places) > 0 THEN 'POINTS' END AS finding,
       len(places) AS point_count, [p.return_periods[n] FOR n IN places[:5]] AS shown_periods,
       [p.position_values[n] FOR n IN places[:5]] AS prod_values,
       [t.position_values[n] FOR n IN places[:5]] AS test_values
FROM (SELECT *, coalesce(found, []) AS places
      FROM paired_curves LEFT JOIN points USING (configuration_id, pair_row, perspective, ep_type))
WHERE finding IS NOT NULL
