-- uses: workbook_cells, expected_headers, workbook_structure_checks
WITH filled AS (
    SELECT *, json_kind IN ('BIGINT', 'UBIGINT', 'DOUBLE')
              OR regexp_full_match(value, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\s*') AS is_numeric,
           row_num > min(row_num) OVER (PARTITION BY configuration_id, sheet, header, value) AS repeats
    FROM workbook_cells WHERE value IS NOT NULL
), findings AS (
    SELECT configuration_id, sheet, row_num, header, 'NULL-001' AS code
    FROM sheet_rows JOIN expected_headers USING (sheet)
    WHERE filled AND (cells ->> header) IS NULL
    UNION ALL
    SELECT configuration_id, sheet, row_num, header, unnest([
        if(repeats AND sheet || ': ' || header IN (
               'Databases: Database', 'Portfolios: Portfolio', 'Analysis Table: Analysis Name',
               'Reinsurance Treaties: Treaty Name', 'Reinsurance Treaties: Treaty Number',
               'ExposureGroup <-> Portname: ExposureGroup', 'ExposureGroup <-> Portname: Portname',
               'Reference Data: Model Profiles', 'Reference Data: Output Profiles',
               'Reference Data: Event Rate Schemes'), 'DUPLICATE', NULL),
        if(header LIKE '%?' AND value NOT IN ('Y', 'N')
           OR header = 'Type' AND value NOT IN ('Working Excess', 'Quota Share')
           OR sheet = 'Databases' AND header = 'Database'
              AND NOT regexp_matches(value, '^(RM_|RMS_|TEST_)EDM_[0-9]{6}_'), 'FMT-001', NULL),
        if(contains(header, '%') AND NOT is_numeric, 'NOT-NUMERIC', NULL),
        if(contains(header, '%') AND is_numeric
           AND try_cast(value AS DOUBLE) NOT BETWEEN 0 AND 100, 'RANGE-001', NULL),
        if(header = 'Expiration Date' AND value <= (cells ->> 'Inception Date'), 'BUS-002', NULL)])
    FROM filled
)
SELECT * FROM findings
ANTI JOIN (FROM workbook_structure_checks WHERE code = 'STRUCT-002') USING (configuration_id, sheet)
WHERE code IS NOT NULL AND sheet NOT IN ('Metadata', 'Groupings', 'Analysis Pairs')
