SELECT date_value, unnest(['USFL_Other', 'USIF_Other']) AS program, location_id AS accntnum,
       location_id AS locnum,
       CASE upper(rtrim(state)) WHEN 'PR' THEN 'PRI' WHEN 'VI' THEN 'VIR' ELSE 'USA' END AS cntrycode,
       if(precise, latitude, 0) AS latitude, if(precise, longitude, 0) AS longitude,
       '12/31/' || if(rtrim(year_built) <= '1800', '9999', year_built) AS yearbuilt,
       (value_a + fl_attachment_a)::DECIMAL(18, 2) AS cv4val,
       value_b AS cv5val, value_c AS cv6val, value_d AS cv7val,
       fl_limit_a AS cv4limit, fl_limit_b AS cv5limit, fl_limit_c AS cv6limit, fl_limit_d AS cv7limit,
       if(bare, 0, fl_ded_a) AS cv4ded, if(bare, 0, fl_ded_b) AS cv5ded,
       if(bare, 0, fl_ded_c) AS cv6ded, if(bare, 0, fl_ded_d) AS cv7ded, 0::DECIMAL(18, 2) AS siteded
FROM (SELECT *, fl_ded_a + fl_ded_b + fl_ded_c + fl_ded_d = 0 AS bare,
             upper(rtrim(geocoding_level))
                 NOT IN ('ZIPCODE LEVEL', 'UW_SPECTRUM_ZIPCODE LEVEL') AS precise
      FROM exposures)
WHERE upper(rtrim(other_flood_ind)) = 'Y'
