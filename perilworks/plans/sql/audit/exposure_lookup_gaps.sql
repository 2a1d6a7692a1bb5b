WITH uses AS (
    SELECT date_value, unnest(['product', 'association', 'elevation']) AS lookup_name,
           upper(rtrim(unnest([product_group_roe, association_name, location_id]))) AS lookup_key,
           upper(rtrim(product_type)) AS product,
           coalesce(list_sum([value_a, value_b, value_c, value_d]), 0) AS worth
    FROM exposures
), matched AS (
    SELECT *,
           if(lookup_name = 'product',
              (SELECT count(*) FROM product_groups WHERE upper(rtrim(product_group_roe)) = lookup_key),
              (SELECT count(*) FROM flood_lookups l
               WHERE l.date_value = uses.date_value AND l.lookup = lookup_name
                 AND upper(rtrim(coalesce(association_name, location_id))) = lookup_key)) AS matches
    FROM uses
    WHERE lookup_name = 'product' OR product IN ('FB', 'EF', 'EG')
)
SELECT date_value, lookup_name, lookup_key, matches, count(*) AS exposure_rows,
       sum(worth) AS replacement_value
FROM matched
WHERE matches <> 1
GROUP BY ALL
