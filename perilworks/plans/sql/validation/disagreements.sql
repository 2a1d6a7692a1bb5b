-- uses: compared_values
SELECT *
FROM compared_values
WHERE x IS DISTINCT FROM y OR (a IS NULL) <> (b IS NULL)
   OR if(abs(a) < 1 AND abs(b) < 1, abs(a - b) > 1e-9 * greatest(abs(a), abs(b)),
         abs(round_even(a * 100, 0) - round_even(b * 100, 0)) > 100 * 100)
