-- The complete layout has more columns, but the same records and amounts.
-- uses: data_extraction
SELECT * FROM data_extraction
