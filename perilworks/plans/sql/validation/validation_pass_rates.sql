-- uses: result_validation
WITH outcomes AS (
    SELECT configuration_id, unnest(['GR', 'GU', 'RL', 'ALL']) AS perspective, gr_stats = 'ERROR' AS erred,
           list_has_any(unnest([[settings, gr_stats, gr_ep, gr_elt, gr_plt],
                                [settings, gu_stats, gu_ep, gu_elt, gu_plt],
                                [settings, rl_stats, rl_ep, rl_elt, rl_plt], [status]]),
                        ['FAIL', 'ERROR']) AS failed
    FROM result_validation
)
SELECT configuration_id, perspective, count(*) AS pair_count,
       count(*) FILTER (NOT failed) AS passed_count, count(*) FILTER (failed) AS failed_count,
       count(*) FILTER (erred) AS error_count, 100 * passed_count / pair_count AS pass_rate,
       failed_count = 0 AS all_passed
FROM outcomes
GROUP BY configuration_id, perspective
