-- uses: numbered_buildings
SELECT date_value, unnest(['USFL_Excess', 'USIF_Excess']) AS program,
       upper(rtrim(association_acct_num)) AS accntnum, upper(rtrim(association_name)) AS userdef1,
       upper(rtrim(qem_product_group)) AS userdef2, upper(rtrim(qs_indicator)) AS userdef3,
       product AS userdef4, upper(rtrim(net_legal_entity)) AS usertxt1, unnest([2, 4]) AS policytype,
       sum(policy_limit) AS blanlimamt, sum(policy_premium) AS blanpreamt, 0.00 AS blandedamt,
       min(effective_date) AS inceptdate, max(expiration_date) AS expiredate
FROM numbered_buildings
WHERE product <> 'FB'
GROUP BY date_value, accntnum, userdef1, userdef2, userdef3, userdef4, usertxt1
