-- uses: existing_entities, portfolio_readiness, cedant_check, split_rules
WITH rules AS (
    SELECT unnest(batch_types) AS batch_type, kind, keys, need FROM (VALUES
        (['EDM Creation'], 'edm', ['Database'], 'absent'),
        (['EDM Creation'], 'server', [], 'present'),
        (['Portfolio Mapping'], 'portfolio', [], 'absent'),
        (['Portfolio Creation', 'MRI Import', 'EDM DB Upgrade', 'GeoHaz', 'Portfolio Mapping',
          'Analysis'], 'edm', ['Database'], 'present'),
        (['Create Reinsurance Treaties'], 'edm', ['Database'], 'one cedant'),
        (['Create Reinsurance Treaties'], 'treaty', ['Treaty Name'], 'absent'),
        (['Portfolio Creation'], 'portfolio', ['Portfolio'], 'absent'),
        (['MRI Import'], 'portfolio', ['Portfolio'], 'no accounts'),
        (['GeoHaz'], 'portfolio', ['Portfolio'], 'locations'),
        (['Portfolio Mapping'], 'portfolio', ['Portfolio'], 'accounts'),
        (['Analysis'], 'portfolio', ['Portfolio'], 'present'),
        (['Analysis'], 'treaty', ['Reinsurance Treaty ' || n FOR n IN range(1, 6)], 'present'),
        (['Analysis'], 'model_profile', ['Analysis Profile'], 'present'),
        (['Analysis'], 'output_profile', ['Output Profile'], 'present'),
        (['Analysis'], 'event_rate_scheme', ['Event Rate'], 'present'),
        (['Analysis'], 'analysis', ['Analysis Name'], 'absent'),
        (['Grouping', 'Grouping Rollup'], 'group', ['Group_Name'], 'absent'),
        (['Grouping', 'Grouping Rollup'], 'group', ['items'], 'member'),
        (['Export to RDM'], 'rdm', ['rdm_name'], 'absent'),
        (['Export to RDM'], 'group', ['analysis_names'], 'member')) r(batch_types, kind, keys, need)
), planned AS (
    SELECT configuration_id, cells ->> if(sheet = 'Groupings', 'Group_Name', 'Analysis Name') AS name,
           bool_or(sheet = 'Groupings') AS planned_group,
           arg_max(cells ->> 'Database', row_num) FILTER (sheet <> 'Groupings') AS planned_db
    FROM sheet_rows WHERE sheet IN ('Groupings', 'Analysis Table') GROUP BY 1, 2
), named AS (
    SELECT batch_id, batch_type, configuration_id, config_data, kind, need,
           unnest(CASE WHEN need = 'member' THEN (config_data -> keys[1]) ->> '$[*]'
                       WHEN kind = 'server' THEN ['databridge-1']
                       WHEN keys = [] THEN sub_portfolios
                       ELSE [config_data ->> k FOR k IN keys] END) AS name
    FROM jobs JOIN cycle_steps USING (batch_id) JOIN rules USING (batch_type)
    LEFT JOIN (SELECT base, list(portname) AS sub_portfolios FROM split_rules GROUP BY base)
         ON base = (config_data ->> 'Portfolio')
    WHERE skipped IS NOT TRUE
), described AS (
    SELECT *, need = 'member' AND coalesce(
                  try_cast(config_data ->> 'is_group' AS BOOLEAN), planned_group, false) AS is_group,
           if(need = 'member' AND NOT is_group,
              coalesce(config_data ->> 'edm_name', planned_db), NULL) AS member_db
    FROM named LEFT JOIN planned USING (configuration_id, name)
), wanted AS (
    SELECT DISTINCT batch_id, batch_type, if(member_db IS NULL, kind, 'analysis') AS kind, need,
           is_group, described.kind IN ('portfolio', 'treaty', 'analysis') AS scoped,
           if(scoped, config_data ->> 'Database', member_db) AS db_name, name
    FROM described
), sought AS (
    SELECT *, 'ENT-' || upper(replace(kind, 'portfolio', 'port')) AS stem,
           EXISTS (FROM existing_entities e WHERE e.kind = w.kind AND e.name = w.name
                   AND e.db_name IS NOT DISTINCT FROM w.db_name)
           OR EXISTS (FROM platform_references r WHERE r.kind = 'server' AND r.kind = w.kind
                      AND r.name = w.name) AS found
    FROM wanted w
    WHERE name IS NOT NULL AND (db_name IS NOT NULL OR NOT scoped)
)
SELECT batch_id, batch_type, kind, s.db_name, name,
       CASE WHEN need = 'absent' THEN if(found, stem || '-001', NULL)
            WHEN need = 'member' AND batch_type = 'Export to RDM'
                AND NOT bool_or(found AND need = 'member') OVER (PARTITION BY batch_id)
                THEN 'ENT-RDM-002'
            WHEN need = 'member' THEN
                if(found, NULL, if(is_group, 'WARN-GROUP-001', 'WARN-ANALYSIS-001'))
            WHEN NOT found AND kind = 'server' THEN 'ENT-SERVER-001'
            WHEN NOT found THEN coalesce(
                'API-REF-00'
                    || list_position(['model_profile', 'output_profile', 'event_rate_scheme'], kind),
                stem || '-002')
            WHEN need = 'one cedant' THEN cedant_code
            WHEN need = 'no accounts' AND account_count > 0 THEN 'ENT-ACCT-001'
            WHEN need = 'accounts' AND account_count = 0 THEN 'ENT-ACCT-002'
            WHEN need = 'locations' AND location_count = 0 THEN 'ENT-LOC-001' END AS code,
       if(code LIKE 'WARN-%', 'WARNING', 'ERROR') AS severity
FROM sought s
LEFT JOIN portfolio_readiness p ON kind = 'portfolio' AND p.db_name = s.db_name AND portname = name
LEFT JOIN (SELECT db_name AS database, code AS cedant_code FROM cedant_check)
     ON kind = 'edm' AND database = name
QUALIFY code IS NOT NULL
