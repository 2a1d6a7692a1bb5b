-- uses: program_exposures
SELECT book, date_value, program, location_id AS accntnum, product_group_roe AS accntname,
       coalesce(CASE book
           WHEN 'mainland' THEN
               CASE upper(rtrim(business_unit)) WHEN 'LEND' THEN 'Lend' WHEN 'PROP' THEN 'Prop' END
           WHEN 'hurricane' THEN
               CASE WHEN bucket ILIKE '%ENTA%' THEN 'ENTA'
                    WHEN bucket ILIKE '%ENTB%' THEN 'ENTB'
                    WHEN bucket ILIKE '%GH - HU - FL%' THEN 'GH FL'
                    WHEN bucket ILIKE '%GH - HU - xFL%' THEN 'GH xFL'
                    WHEN bucket ILIKE '%GS - HU - FL%' THEN 'GS FL'
                    WHEN bucket ILIKE '%GS - HU - xFL%' THEN 'GS xFL' END
           ELSE
               CASE WHEN bucket ILIKE '%Marisel%' THEN 'Marisel Bank'
                    WHEN bucket ILIKE '%Tovan%' THEN 'Tovan Bank'
                    WHEN bucket ILIKE '%Quenby%' THEN 'Quenby'
                    WHEN bucket ILIKE '%lend%' THEN 'Other Lending' END
       END, 'LOB') AS lobname,
       policytype, effective_date AS inceptdate, expiration_date AS expiredate,
       policy_limit AS blanlimamt, policy_premium AS blanpreamt, bucket AS userdef1,
       qem_product_group AS usertxt1, business_unit AS usertxt2,
       if(upper(rtrim(business_unit)) = 'CLAY', client_name, account_number) AS policyusertxt1,
       'USD' AS currency
FROM program_exposures
