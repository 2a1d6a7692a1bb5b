-- uses: located_buildings
SELECT date_value, unnest(['USFL_Excess', 'USIF_Excess']) AS program,
       association_acct_num AS accntnum, location_id AS locnum,
       if(contents, 0, 1) AS primarybldg, if(contents, 1, stories) AS numstories,
       custom_elevation AS elevation, if(rtrim(custom_elevation) <> '-999', 13, 0) AS elevmatch,
       lfe_feet AS buildingelevation, if(rtrim(lfe_feet) <> '-999', 13, 0) AS buildingelevationmatch,
       if(contents, 0, value_a) AS cv4val, if(contents, 0, value_b) AS cv5val,
       if(stories > 1 AND NOT contents, 1, value_c) AS cv6val, if(contents, 0, value_d) AS cv7val,
       if(contents, 0, fl_limit_a) AS cv4limit, if(contents, 0, fl_limit_b) AS cv5limit,
       if(contents, 0, fl_limit_c) AS cv6limit, if(contents, 0, fl_limit_d) AS cv7limit,
       if(contents, 0, fl_attachment_a) AS cv4ded, if(contents, 0, fl_attachment_c) AS cv6ded
FROM located_buildings
WHERE product <> 'FB'
