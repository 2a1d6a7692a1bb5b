SELECT *, if(loss_table = 'PLT', [period_id::VARCHAR, event_date::VARCHAR, loss_date::VARCHAR]::VARCHAR, '')
              AS period_key
FROM losses
QUALIFY row_id = max(row_id)
    OVER (PARTITION BY analysis_id, loss_table, perspective, event_id, period_key)
