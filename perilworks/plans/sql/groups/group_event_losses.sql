-- uses: group_leaf_analyses, latest_losses
SELECT configuration_id, group_name, perspective, event_id, count(*) AS member_count,
       sum(position_value) AS loss, sum(position_value * rate) AS annual_loss
FROM group_leaf_analyses
JOIN analyses ON analysis_name = leaf AND NOT is_group
JOIN latest_losses USING (analysis_id)
WHERE loss_table = 'ELT' AND event_id IS NOT NULL
GROUP BY ALL
