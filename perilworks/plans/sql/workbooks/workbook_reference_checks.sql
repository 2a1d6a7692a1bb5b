-- uses: workbook_cells
WITH filled AS (
    SELECT *, sheet || ': ' || header AS place FROM workbook_cells WHERE value IS NOT NULL
), links AS (
    SELECT code, unnest(places) AS place, targets FROM (VALUES
        ('REF-001', ['Portfolios: Database', 'Analysis Table: Database'], ['Databases: Database']),
        ('REF-001', ['Analysis Table: Portfolio'], ['Portfolios: Portfolio']),
        ('REF-001', ['GeoHaz Thresholds: Import File'], ['Portfolios: Import File']),
        ('REF-004', ['Analysis Table: Analysis Profile'], ['Reference Data: Model Profiles']),
        ('REF-005', ['Analysis Table: Output Profile'], ['Reference Data: Output Profiles']),
        ('REF-006', ['Analysis Table: Event Rate'], ['Reference Data: Event Rate Schemes']),
        ('REF-007', ['Analysis Table: Reinsurance Treaty ' || n FOR n IN range(1, 6)],
         ['Reinsurance Treaties: Treaty Name']),
        ('REF-PRODUCT', ['Products and Perils: Analysis Name'],
         ['Analysis Table: Analysis Name', 'Groupings: Group_Name'])) l(code, places, targets)
)
SELECT configuration_id, sheet, row_num, header, code, value
FROM filled c JOIN links USING (place)
WHERE NOT EXISTS (FROM filled t WHERE t.configuration_id = c.configuration_id
                  AND t.value = c.value AND list_contains(targets, t.place))
UNION ALL
SELECT configuration_id, sheet, row_num, header, 'BUS-005', value
FROM filled
WHERE place = 'Products and Perils: Peril' AND (cells ->> 'Product Group') IS NOT NULL
QUALIFY row_num > min(row_num) OVER (PARTITION BY configuration_id, value, cells ->> 'Product Group')
UNION ALL
SELECT configuration_id, sheet, row_num, header, 'BUS-001', value
FROM filled
ANTI JOIN (FROM filled WHERE place = 'Portfolios: Database' AND (cells ->> 'Base Portfolio?') = 'Y')
     USING (configuration_id, value)
WHERE place = 'Databases: Database'
