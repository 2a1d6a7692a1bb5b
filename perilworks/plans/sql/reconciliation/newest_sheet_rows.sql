SELECT * FROM sheet_rows WHERE configuration_id = (SELECT max(configuration_id) FROM sheet_rows)
