-- uses: analysis_pairs_load, known_pairs, compare_settings, compare_statistics, compare_ep_curves
-- uses: loss_findings
WITH failures AS (
    SELECT configuration_id, pair_row, 'settings' AS part FROM compare_settings
    UNION SELECT configuration_id, pair_row, lower(perspective) || '_stats' FROM compare_statistics
    UNION SELECT configuration_id, pair_row, lower(perspective) || '_ep' FROM compare_ep_curves
    UNION SELECT configuration_id, pair_row, lower(perspective) || '_' || endpoint FROM loss_findings
), parts AS (
    SELECT *, unnest(['settings', 'gr_stats', 'gr_ep', 'gr_elt', 'gr_plt', 'gu_stats', 'gu_ep',
                      'gu_elt', 'gu_plt', 'rl_stats', 'rl_ep', 'rl_elt', 'rl_plt']) AS part
    FROM analysis_pairs_load LEFT JOIN known_pairs USING (configuration_id, pair_row)
    WHERE accepted
), verdicts AS (
    SELECT configuration_id, pair_row, prod_id, test_id, test_name, part,
           CASE WHEN prod IS NULL THEN if(part = 'settings', 'N/A', 'ERROR')
                WHEN part LIKE '%plt' AND prod.settings.engine_type IS DISTINCT FROM 'HD' THEN 'N/A'
                WHEN failures.part IS NOT NULL THEN 'FAIL' ELSE 'PASS' END AS verdict
    FROM parts LEFT JOIN failures USING (configuration_id, pair_row, part)
)
SELECT *
FROM (SELECT *, if(bool_or(verdict IN ('FAIL', 'ERROR')) OVER (PARTITION BY configuration_id, pair_row),
                   'FAIL', 'PASS') AS status
      FROM verdicts)
PIVOT (max(verdict) FOR part IN ('settings', 'gr_stats', 'gr_ep', 'gr_elt', 'gr_plt', 'gu_stats',
                                 'gu_ep', 'gu_elt', 'gu_plt', 'rl_stats', 'rl_ep', 'rl_elt', 'rl_plt'))
