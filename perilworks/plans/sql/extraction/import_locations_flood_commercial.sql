-- uses: located_buildings
SELECT date_value, unnest(['USFL_Commercial', 'USIF_Commercial']) AS program,
       association_acct_num AS accntnum, location_id AS locnum, contents AS contents_row,
       custom_elevation AS elevation, if(rtrim(custom_elevation) <> '-999', 13, 0) AS elevmatch,
       if(contents, 0, value_a) AS cv4val, if(contents, 0, value_b) AS cv5val,
       if(stories > 1 AND NOT contents, 1, value_c) AS cv6val, if(contents, 0, value_d) AS cv7val,
       if(contents, 0, la) AS cv4limit, if(contents, 0, fl_limit_b) AS cv5limit,
       if(contents, 0, lc) AS cv6limit, if(contents, 0, fl_limit_d) AS cv7limit,
       if(contents OR bare, 0, fl_ded_a) AS cv4ded, if(contents OR bare, 0, fl_ded_b) AS cv5ded,
       if(contents OR bare, 0, fl_ded_c) AS cv6ded, if(contents OR bare, 0, fl_ded_d) AS cv7ded,
       if(bare AND NOT contents, fl_deductible, 0) AS siteded, if(contents, 0, combined) AS combinedlim
FROM located_buildings
WHERE product = 'FB'
