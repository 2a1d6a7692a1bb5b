-- uses: loss_findings
SELECT * EXCLUDE (endpoint, period_id, event_date, loss_date) FROM loss_findings WHERE endpoint = 'elt'
