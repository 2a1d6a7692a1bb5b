-- uses: paired_losses, disagreements
WITH fields AS (
    SELECT configuration_id, pair_row, perspective, endpoint, record_key,
           list(field ORDER BY field) AS names
    FROM disagreements GROUP BY ALL
), judged AS (
    SELECT configuration_id, pair_row, endpoint, perspective, event_id,
           coalesce(p, t).period_id AS period_id, coalesce(p, t).event_date AS event_date,
           coalesce(p, t).loss_date AS loss_date,
           CASE WHEN t IS NULL THEN 'MISSING_IN_TEST'
                WHEN names IS NOT NULL THEN 'DIFFERENT'
                WHEN p IS NULL AND (endpoint = 'elt' OR count(p) OVER series = 0) THEN 'EXTRA_IN_TEST'
           END AS finding,
           coalesce(names, []) AS fields, p.position_value AS prod_loss, t.position_value AS test_loss
    FROM paired_losses
    LEFT JOIN fields USING (configuration_id, pair_row, perspective, endpoint, record_key)
    WINDOW series AS (PARTITION BY configuration_id, pair_row, perspective, endpoint)
)
SELECT * FROM judged WHERE finding IS NOT NULL
