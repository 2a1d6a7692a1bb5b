-- The headers of each sheet; a star marks those whose cells may be empty.
SELECT sheet, rtrim(starred, '*') AS header, starred NOT LIKE '%*' AS filled
FROM (SELECT sheet, unnest(headers) AS starred FROM (VALUES
    ('Metadata', ['Key', 'Value']),
    ('Databases', ['Database', 'Store in Data Bridge?']),
    ('Portfolios', ['Portfolio', 'Database', 'Import File', 'Base Portfolio?']),
    ('Reinsurance Treaties',
     ['Treaty Name', 'Treaty Number', 'Type', 'Per-Risk Limit', 'Occurrence Limit',
      'Attachment Point', 'Inception Date', 'Expiration Date', 'Currency', 'Attachment Basis',
      'Exposure Level', '% Covered', '% Place', '% Share', '% Retention', 'Premium',
      'Reinstatements', '% Reinstatement Charge', 'Aggregate Limit', 'Aggregate Deductible Amount',
      'Inuring Priority', 'Producer*', 'Tags*']),
    ('GeoHaz Thresholds', ['Geocode Level', 'Import File', '% of Grand Total', 'Threshold %']),
    ('Analysis Table',
     ['Database', 'Portfolio', 'Analysis Name', 'Analysis Profile', 'Output Profile', 'Event Rate*']
     || ['Reinsurance Treaty ' || n || '*' FOR n IN range(1, 6)]
     || ['Tag 1', 'Tag 2*', 'Tag 3*', 'Tag 4*', 'Tag 5*']),
    ('Groupings', ['Group_Name']),
    ('Products and Perils', ['Analysis Name', 'Peril*', 'Product Group*']),
    ('Reference Data', ['Model Profiles*', 'Output Profiles*', 'Event Rate Schemes*']),
    ('ExposureGroup <-> Portname', ['ExposureGroup', 'Portname'])) s(sheet, headers))
