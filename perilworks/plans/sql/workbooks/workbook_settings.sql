SELECT configuration_id, cells ->> 'Key' AS setting, cells ->> 'Value' AS value,
       json_type(cells, 'Value') AS json_kind
FROM sheet_rows
WHERE sheet = 'Metadata'
QUALIFY row_number() OVER (PARTITION BY configuration_id, setting ORDER BY row_num DESC) = 1
