-- uses: rated_analyses
WITH objects AS (
    SELECT object_id, kind, name, coalesce(details ->> 'modelRegionCode', '') AS code,
           coalesce(details ->> 'modelVersion', '') AS version,
           coalesce(try_cast(details ->> 'id' AS BIGINT), 0) AS id,
           coalesce(try_cast(details ->> 'eventRateSchemeId' AS BIGINT), 0) AS rates,
           coalesce(try_cast(details ->> 'defaultPeriods' AS BIGINT), 0) AS default_periods,
           [trim(v) FOR v IN string_split(coalesce(details ->> 'rlVersion', ''), ',')] AS engines
    FROM platform_objects
), regions AS (
    SELECT analysis_id, position, own_peril, own_region, coalesce(r.framework, '') AS framework,
           coalesce(r.engine_version, '') AS engine, coalesce(r.sub_region, '') AS sub_region,
           coalesce(r.rate_scheme_id, 0) AS own_rates, coalesce(r.pet_id, 0) AS pet_id,
           coalesce(r.periods, 0) AS own_periods,
           CASE WHEN own_rates > 0 THEN own_rates WHEN scheme > 0 THEN scheme END AS wanted
    FROM (SELECT *, unnest(regions) AS r, generate_subscripts(regions, 1)::INT AS position
          FROM rated_analyses)
), coded AS (
    SELECT *, coalesce(if(length(pet) < 2, '', right(pet, 2)), own_peril) AS peril_code,
           coalesce(if(length(pet) < 2, '', left(pet, -2)), own_region) AS region_code
    FROM (SELECT *, (SELECT arg_min(code, object_id) FROM objects
                     WHERE kind = 'pet' AND id = pet_id AND framework = 'PLT') AS pet
          FROM regions)
), chosen AS (
    SELECT *, CASE
        WHEN framework = 'PLT' THEN [0, pet_id, own_periods]
        WHEN wanted IS NOT NULL THEN
            (SELECT arg_min([rates, id, default_periods], object_id) FROM objects
             WHERE kind = 'simulation_set' AND rates = wanted)
        ELSE (SELECT first([rates, id, default_periods] ORDER BY id DESC, object_id) FROM objects
              WHERE kind = 'simulation_set' AND code = region_code || peril_code
                AND list_contains(engines, engine)) END AS found
    FROM coded
)
SELECT analysis_id, position, framework, engine AS engine_version,
       sub_region || peril_code AS model_region_code, peril_code, region_code,
       coalesce((SELECT first(version ORDER BY code <> region_code || peril_code, object_id)
                 FROM objects WHERE kind = 'model_version' AND name = engine),
                replace(replace(engine, 'HDv', ''), 'RL', '')) AS model_version,
       coalesce(found[1], own_rates) AS scheme_id, coalesce(found[2], 0) AS set_id,
       coalesce(found[3], 0) AS periods
FROM chosen
