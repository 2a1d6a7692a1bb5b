-- uses: association_buildings
SELECT b.*, l.association_acct_num
FROM association_buildings b
JOIN flood_lookups l ON l.date_value = b.date_value
     AND upper(rtrim(l.association_name)) = upper(rtrim(b.association_name))
