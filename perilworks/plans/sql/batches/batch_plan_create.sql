-- uses: workbook_load, treaty_database_pairs, group_classification, export_list
WITH items AS (
    SELECT configuration_id, sheet AS source FROM sheet_rows
    WHERE sheet <> 'Portfolios' OR (cells ->> 'Base Portfolio?') = 'Y'
    UNION ALL SELECT configuration_id, 'treaty pairs' FROM treaty_database_pairs
    UNION ALL SELECT configuration_id, kind FROM group_classification
    UNION ALL SELECT configuration_id, 'export list' FROM export_list
), batches AS (
    SELECT configuration_id, place, batch_type, count(items.source) AS job_count
    FROM workbook_load
    JOIN (VALUES (1, 'Data Extraction', 'Portfolios'), (2, 'EDM Creation', 'Databases'),
                 (3, 'Portfolio Creation', 'Portfolios'), (4, 'MRI Import', 'Portfolios'),
                 (5, 'Create Reinsurance Treaties', 'treaty pairs'), (6, 'EDM DB Upgrade', 'Databases'),
                 (7, 'GeoHaz', 'Portfolios'), (8, 'Portfolio Mapping', 'Portfolios'),
                 (9, 'Analysis', 'Analysis Table'), (10, 'Grouping', 'ANALYSIS_ONLY'),
                 (11, 'Grouping Rollup', 'ROLLUP'), (12, 'Export to RDM', 'export list'))
         t(place, batch_type, source) ON status = 'VALID'
    LEFT JOIN items USING (configuration_id, source)
    GROUP BY configuration_id, place, batch_type
    HAVING job_count > 0 OR place = 5
), numbered AS (
    SELECT *, (SELECT coalesce(max(batch_id), 0) FROM cycle_steps) + row_number() OVER plan AS batch_id,
           (SELECT coalesce(max(job_id), 0) FROM jobs) + (sum(job_count) OVER plan)::BIGINT AS last_id
    FROM batches
    WINDOW plan AS (ORDER BY configuration_id, place)
)
SELECT configuration_id, batch_type, batch_id, job_count,
       if(job_count > 0, last_id - job_count + 1, NULL) AS first_job_id,
       if(job_count > 0, last_id, NULL) AS last_job_id
FROM numbered
