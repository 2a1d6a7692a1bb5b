-- Commercial and excess flood buildings, with the per-building terms of commercial flood.
SELECT *,
       if(limit_type = per_building AND separate = 'Y', blanket_building_limit, fl_limit_a) AS la,
       if(limit_type = per_building AND separate = 'Y', blanket_content_limit, fl_limit_c) AS lc,
       if(limit_type = per_building AND separate = 'N', blanket_combined_limit,
          if(sub_type = per_building, sublimit, 0)) AS combined,
       coalesce(ded_type = per_building OR fl_ded_a + fl_ded_b + fl_ded_c + fl_ded_d = 0, false) AS bare
FROM (SELECT *, upper(rtrim(product_type)) AS product, upper(rtrim(blanket_limit_type)) AS limit_type,
             upper(rtrim(blanket_separate)) AS separate, upper(rtrim(blanket_ded_type)) AS ded_type,
             upper(rtrim(sublimit_type)) AS sub_type, 'PER BUILDING PER OCCURRENCE' AS per_building,
             limit_type IN ('POLICY LEVEL PER OCCURRENCE', 'ANNUAL AGGREGATE') AS blanket
      FROM exposures)
WHERE product IN ('FB', 'EF', 'EG')
