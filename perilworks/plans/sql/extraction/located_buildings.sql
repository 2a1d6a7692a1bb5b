-- Each building per pair of lookup rows, and once more as a contents row if it is tall.
-- uses: numbered_buildings
SELECT b.*, l.custom_elevation, l.lfe_feet,
       unnest(if(stories > 1 AND value_c <> 0, [false, true], [false])) AS contents
FROM numbered_buildings b
JOIN flood_lookups l ON l.date_value = b.date_value
     AND upper(rtrim(l.location_id)) = upper(rtrim(b.location_id))
