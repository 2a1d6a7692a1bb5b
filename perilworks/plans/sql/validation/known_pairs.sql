-- The listed pairs whose two analyses exist, with both analyses as structs.
-- uses: analysis_pairs_load
SELECT configuration_id, pair_row, p AS prod, t AS test
FROM analysis_pairs_load
JOIN analyses p ON p.app_analysis_id = prod_id::VARCHAR
JOIN analyses t ON t.app_analysis_id = test_id::VARCHAR
