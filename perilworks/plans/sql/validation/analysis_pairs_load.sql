WITH texts AS (
    SELECT configuration_id, row_num AS pair_row,
           [regexp_replace(cells ->> header, '^[\s\pZ]+|[\s\pZ]+$', '', 'g') FOR header IN
            ['production_app_analysis_id', 'test_app_analysis_id', 'test_analysis_name']] AS cell,
           [if(regexp_full_match(t, '[+-]?[0-9]+'), try_cast(t AS BIGINT), NULL) FOR t IN cell] AS id
    FROM sheet_rows WHERE sheet = 'Analysis Pairs'
)
SELECT configuration_id, pair_row, id[1] AS prod_id, id[2] AS test_id, nullif(cell[3], '') AS test_name,
       prod_id IS NOT NULL AND test_id IS NOT NULL AS accepted
FROM texts
