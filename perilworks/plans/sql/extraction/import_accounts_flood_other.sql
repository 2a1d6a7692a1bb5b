SELECT date_value, unnest(['USFL_Other', 'USIF_Other']) AS program, location_id AS accntnum,
       product_group_roe AS accntname,
       'FLD Other' || if(upper(rtrim(state)) IN ('PR', 'VI'), ' CB',
                         if(upper(rtrim(main_bu)) = 'CLAY', ' Clay', '')) AS lobname,
       unnest([2, 4]) AS policytype, effective_date AS inceptdate, expiration_date AS expiredate,
       fl_attachment_a AS undcovamt, coalesce(fl_deductible, fl_ded_a) AS blandedamt,
       fl_modeled_tiv AS blanlimamt, policy_premium AS blanpreamt, fl_bucket AS userdef1,
       qem_product_group AS usertxt1, business_unit AS usertxt2,
       if(upper(rtrim(business_unit)) = 'CLAY', client_name, account_number) AS policyusertxt1
FROM exposures
WHERE upper(rtrim(other_flood_ind)) = 'Y'
