-- uses: newest_sheet_rows
WITH judged AS (
    SELECT analysis_id, analysis_name,
           CASE WHEN EXISTS (FROM newest_sheet_rows WHERE sheet = 'Analysis Table'
                             AND (cells ->> 'Analysis Name') = analysis_name
                             AND (cells ->> 'Database') = edm_name) THEN 'WORKBOOK_ANALYSIS'
                WHEN is_group AND analysis_name IN (SELECT cells ->> 'Group_Name' FROM newest_sheet_rows
                                                    WHERE sheet = 'Groupings') THEN 'WORKBOOK_GROUP'
                WHEN is_group AND contains(analysis_name, 'Draft') THEN 'NAME_PATTERN' END AS reason,
           (SELECT count(*) FROM losses l WHERE l.analysis_id = a.analysis_id) AS loss_rows
    FROM analyses a
)
SELECT * FROM judged WHERE reason IS NOT NULL
