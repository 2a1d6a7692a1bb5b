-- The records that disagree under the tolerance of the sampled checks.
-- uses: compared_values
SELECT DISTINCT configuration_id, pair_row, perspective, endpoint, record_key, true AS differs
FROM compared_values
WHERE x IS DISTINCT FROM y OR (a IS NULL) <> (b IS NULL)
   OR if(abs(a) < 1 AND abs(b) < 1, abs(a - b) > 1e-4 * greatest(abs(a), abs(b)),
         abs(round_even(a, 0) - round_even(b, 0)) > 1)
