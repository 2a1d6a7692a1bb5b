-- Every cell of every workbook, as text and with its JSON type.
SELECT configuration_id, sheet, row_num, cells, header, cells ->> header AS value,
       json_type(cells, header) AS json_kind
FROM (SELECT *, unnest(json_keys(cells)) AS header FROM sheet_rows)
