-- uses: loss_findings
SELECT * EXCLUDE (endpoint) FROM loss_findings WHERE endpoint = 'plt'
