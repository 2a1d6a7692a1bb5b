-- uses: known_pairs
WITH settings AS (
    SELECT analysis_id, field, shown, if(field = 'event_rate_schemes', to_json(names)::VARCHAR, shown) AS compared
    FROM (SELECT analysis_id, [s.name FOR s IN settings.event_rate_schemes] AS names,
                 settings.* EXCLUDE (is_multi_event, model_profile, output_profile, event_rate_schemes),
                 settings.is_multi_event::VARCHAR AS is_multi_event,
                 settings.model_profile.name AS model_profile,
                 settings.output_profile.name AS output_profile,
                 if(names IS NULL, NULL, coalesce(array_to_string(names, '|'), '')) AS event_rate_schemes
          FROM analyses)
    UNPIVOT INCLUDE NULLS (shown FOR field IN (COLUMNS(* EXCLUDE (analysis_id, names))))
)
SELECT configuration_id, pair_row, p.field, p.shown AS prod_value, t.shown AS test_value
FROM known_pairs
JOIN settings p ON p.analysis_id = prod.analysis_id
JOIN settings t ON t.analysis_id = test.analysis_id AND t.field = p.field
WHERE p.compared IS DISTINCT FROM t.compared
