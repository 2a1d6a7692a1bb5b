-- uses: analysis_pairs_load, loss_findings
SELECT configuration_id, pair_row, perspective, endpoint, test_name,
       count(*) FILTER (finding = 'MISSING_IN_TEST') AS missing_count,
       count(*) FILTER (finding = 'EXTRA_IN_TEST') AS extra_count,
       count(*) FILTER (finding = 'DIFFERENT') AS different_count,
       list_sort(list_distinct(list(if(finding = 'MISSING_IN_TEST', event_id, NULL))))[:10]
           AS missing_sample,
       list_sort(list_distinct(list(if(finding = 'EXTRA_IN_TEST', event_id, NULL))))[:10]
           AS extra_sample,
       list_sort(list_distinct(list(if(finding = 'DIFFERENT', event_id, NULL))))[:10]
           AS different_sample
FROM loss_findings JOIN analysis_pairs_load USING (configuration_id, pair_row)
GROUP BY 1, 2, 3, 4, 5
