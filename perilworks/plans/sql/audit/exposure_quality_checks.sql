WITH marked AS (
    SELECT date_value, location_id,
           location_id IS NULL AS "ID_NULL",
           count(location_id) OVER (PARTITION BY date_value, location_id) > 1 AS "ID_REPEATED",
           value_a + value_b + value_c + value_d IS NULL AS "VALUE_NULL",
           least(value_a, value_b, value_c, value_d) < 0 AS "VALUE_NEGATIVE",
           NOT regexp_full_match(zipcode, '[0-9]{5}') AS "ZIP_FORMAT",
           len([f FOR f IN [eq_modeled, hu_modeled, ff_modeled, th_modeled]
                IF upper(rtrim(f)) NOT IN ('Y', 'N')]) > 0 AS "FLAG_FORMAT",
           abs(latitude) > 90 AS "LATITUDE_RANGE",
           expiration_date <= effective_date AS "DATE_ORDER",
           length(rtrim(product_group_roe)) > 40 OR length(rtrim(legal_entity)) > 20 AS "NAME_LENGTH",
           product_group_roe IS NOT NULL AND NOT EXISTS (
               FROM product_groups g
               WHERE upper(rtrim(g.product_group_roe)) = upper(rtrim(e.product_group_roe))
           ) AS "PRODUCT_UNKNOWN"
    FROM exposures e
)
SELECT date_value, location_id, rule_name, count(*) AS bad_rows
FROM marked UNPIVOT (broken FOR rule_name IN (COLUMNS(* EXCLUDE (date_value, location_id))))
WHERE broken
GROUP BY ALL
