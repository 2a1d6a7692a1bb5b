-- Analyses with their event rate scheme and model codes.
SELECT *, coalesce(settings.peril_code, '') AS own_peril, coalesce(settings.region_code, '') AS own_region,
       try_cast(if(is_group,
           [e FOR e IN entries IF (e ->> 'key') = 'eventRateSchemes'][1]
               ->> '$.properties[0].value.eventRateSchemeId',
           [e FOR e IN entries IF (e ->> 'key') = 'eventRateSchemeId'][1]
               ->> '$.properties[0].id') AS BIGINT) AS scheme
FROM (SELECT *, json_extract(additional_properties, '$[*]') AS entries FROM analyses)
