-- uses: post_processing_variables
WITH stored AS (
    SELECT details ->> 'inforceDate' AS inforce_date, name AS variable_name,
           details ->> 'value' AS variable_value, details ->> 'status' AS status
    FROM platform_objects WHERE kind = 'post_variable'
), dates AS (
    SELECT inforce_date, max(configuration_id) AS configuration_id,
           EXISTS (FROM stored s
                   WHERE s.inforce_date = v.inforce_date AND status <> 'FINISHED') AS blocked
    FROM post_processing_variables v GROUP BY inforce_date
)
SELECT stored.*, if(blocked, 'BLOCKED', 'UNTOUCHED') AS outcome
FROM stored LEFT JOIN dates USING (inforce_date)
WHERE blocked IS NOT FALSE
UNION ALL
SELECT inforce_date, variable_name, variable_value, NULL, 'WRITTEN'
FROM post_processing_variables JOIN dates USING (inforce_date, configuration_id)
WHERE NOT blocked
