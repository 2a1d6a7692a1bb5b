SELECT date_value, location_id AS locnum, policy_number AS locname, const_code_eq AS bldgclass,
       roof_covering AS wfroofsys, roof_shape AS wfroofgeom, roof_age AS wfroofage,
       clad_code_eq AS cladding, skylights AS wfarchitect,
       if(upper(rtrim(state)) = 'CA' AND upper(rtrim(ff_coverage)) = 'Y'
          AND upper(rtrim(property_type)) IN ('MOBILE HOME', 'SINGLE FAMILY DWELLING')
          AND rtrim(product_type) NOT IN ('09', '69')
          AND upper(rtrim(policy_number)) <> 'MASTER 0001'
          AND business_unit IS NOT NULL
          AND (upper(rtrim(business_unit)) <> 'CLAY' OR effective_date >= DATE '2025-02-01'),
          1, 0) AS wfsuppress
FROM exposures
WHERE upper(rtrim(ff_modeled)) = 'Y' AND upper(rtrim(state)) NOT IN ('PR', 'VI', 'GU')
