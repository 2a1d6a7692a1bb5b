-- uses: analysis_rows
WITH treaties AS (
    SELECT configuration_id, cells ->> 'Treaty Name' AS treaty_name, cells ->> 'Type' AS treaty_type,
           if(json_type(cells, 'Occurrence Limit') IN ('BIGINT', 'UBIGINT'),
              try_cast(cells ->> 'Occurrence Limit' AS BIGINT), NULL) AS occurrence_limit
    FROM sheet_rows
    WHERE sheet = 'Reinsurance Treaties'
    QUALIFY row_number() OVER (PARTITION BY configuration_id, treaty_name ORDER BY row_num DESC) = 1
)
SELECT configuration_id, treaty_name, db_name,
       (row_number() OVER (PARTITION BY configuration_id ORDER BY treaty_name, db_name))::INT AS position,
       count(*) AS analysis_count, treaty_type, occurrence_limit
FROM analysis_rows a JOIN treaties USING (configuration_id)
WHERE list_contains(a.treaties, treaty_name) AND db_name <> '' AND treaty_name <> ''
GROUP BY configuration_id, treaty_name, db_name, treaty_type, occurrence_limit
