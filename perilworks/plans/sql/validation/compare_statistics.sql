-- uses: paired_statistics, disagreements
SELECT configuration_id, pair_row, perspective, try_cast(record_key AS INT) AS position,
       coalesce(field, 'record_count') AS field, a AS prod_value, b AS test_value,
       len(p) AS prod_count, len(t) AS test_count
FROM paired_statistics
LEFT JOIN (FROM disagreements WHERE endpoint = 'stats') d USING (configuration_id, pair_row, perspective)
WHERE len(p) <> len(t) OR d.field IS NOT NULL
