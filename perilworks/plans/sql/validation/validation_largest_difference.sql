-- uses: disagreements
SELECT configuration_id, pair_row, perspective, endpoint, field, a AS prod_value, b AS test_value,
       abs(b - a) AS absolute_diff, 100 * (b - a) / nullif(abs(a), 0) AS percent_diff
FROM disagreements
WHERE a IS NOT NULL AND b IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY configuration_id, pair_row, perspective, endpoint
                           ORDER BY absolute_diff DESC, field, a, b) = 1
