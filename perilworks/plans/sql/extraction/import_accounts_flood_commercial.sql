-- uses: numbered_buildings
SELECT date_value, unnest(['USFL_Commercial', 'USIF_Commercial']) AS program,
       upper(rtrim(association_acct_num)) AS accntnum,
       if(blanket AND separate = 'N', max(blanket_combined_limit),
          if(coalesce(limit_type, '') = '', sum(policy_limit), 0)) AS blanlimamt,
       if(blanket AND separate = 'Y', max(blanket_building_limit), 0) AS cov1limit,
       if(blanket AND separate = 'Y', max(blanket_content_limit), 0) AS cov2limit,
       sum(policy_premium) AS blanpreamt,
       if(ded_type = 'PER OCCURRENCE', max(fl_deductible), 0) AS blandedamt,
       if(sub_type = 'POLICY LEVEL PER OCCURRENCE', max(sublimit), 0) AS cond1limit,
       min(effective_date) AS inceptdate, max(expiration_date) AS expiredate
FROM numbered_buildings
WHERE product = 'FB'
GROUP BY date_value, accntnum, upper(rtrim(association_name)), upper(rtrim(qem_product_group)),
         upper(rtrim(qs_indicator)), upper(rtrim(net_legal_entity)),
         limit_type, blanket, separate, ded_type, sub_type
