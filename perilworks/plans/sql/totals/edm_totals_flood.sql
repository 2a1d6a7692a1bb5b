-- uses: database_totals
SELECT * EXCLUDE (after_split, flood) FROM database_totals WHERE NOT after_split AND flood
