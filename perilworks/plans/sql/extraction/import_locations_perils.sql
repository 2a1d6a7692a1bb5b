-- uses: program_exposures
SELECT date_value, program, location_id AS accntnum, location_id AS locnum, street AS streetname,
       zipcode AS postalcode,
       CASE upper(rtrim(state)) WHEN 'PR' THEN 'PRI' WHEN 'VI' THEN 'VIR' ELSE 'USA' END AS cntrycode,
       if(precise, latitude, 0) AS latitude, if(precise, longitude, 0) AS longitude,
       '12/31/' || if(rtrim(year_built) <= '1800', '9999', year_built) AS yearbuilt,
       value_a AS cv4val, value_b AS cv5val, value_c AS cv6val, value_d AS cv7val,
       la AS cv4limit, lb AS cv5limit, lc AS cv6limit, ld AS cv7limit,
       if(bare, 0, da) AS cv4ded, if(bare, 0, db) AS cv5ded,
       if(bare, 0, dc) AS cv6ded, if(bare, 0, dd) AS cv7ded, if(bare, on_site, 0) AS siteded
FROM (SELECT *, da + db + dc + dd = 0 AS bare,
             upper(rtrim(geocoding_level))
                 NOT IN ('ZIPCODE LEVEL', 'UW_SPECTRUM_ZIPCODE LEVEL') AS precise
      FROM program_exposures)
