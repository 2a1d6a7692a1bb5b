-- Per listed pair and record key, the record of each side.
-- uses: known_pairs, latest_losses
SELECT configuration_id, pair_row, lower(loss_table) AS endpoint, perspective, event_id,
       concat(event_id, period_key) AS record_key,
       any_value(l) FILTER (l.analysis_id = prod.analysis_id) AS p,
       any_value(l) FILTER (l.analysis_id = test.analysis_id) AS t
FROM (SELECT *, unnest([prod.analysis_id, test.analysis_id]) AS side FROM known_pairs)
JOIN latest_losses l ON l.analysis_id = side
WHERE loss_table = 'ELT' OR loss_table = 'PLT' AND prod.settings.engine_type = 'HD'
GROUP BY ALL
