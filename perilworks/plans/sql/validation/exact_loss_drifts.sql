-- The sorted drifts whose percentiles are estimated.
-- uses: paired_losses
SELECT perspective, p.peril AS peril, list_sort(list(abs(p.position_value - t.position_value))) AS drifts
FROM paired_losses
WHERE endpoint = 'elt' AND p.position_value <> t.position_value
GROUP BY ALL
