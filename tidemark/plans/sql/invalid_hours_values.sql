-- Hours texts that are not plain non-negative decimals, with the reason.
SELECT 'project_time' AS source_table, report_row_id AS row_id, hours, CASE WHEN hours IS NULL THEN 'null'
                 WHEN regexp_full_match(hours, '\s*') THEN 'blank'
                 WHEN regexp_full_match(regexp_replace(hours, '^\s+|\s+$', '', 'g'), '[0-9]+(\.[0-9]+)?') THEN 'padded'
                 WHEN regexp_full_match(hours, '-[0-9]+(\.[0-9]+)?') THEN 'negative'
                 ELSE 'not_a_number' END AS reason
  FROM project_time WHERE hours IS NULL OR NOT regexp_full_match(hours, '[0-9]+(\.[0-9]+)?')
UNION ALL
SELECT 'timesheet_entries', time_entry_id, hours, CASE WHEN hours IS NULL THEN 'null'
                 WHEN regexp_full_match(hours, '\s*') THEN 'blank'
                 WHEN regexp_full_match(regexp_replace(hours, '^\s+|\s+$', '', 'g'), '[0-9]+(\.[0-9]+)?') THEN 'padded'
                 WHEN regexp_full_match(hours, '-[0-9]+(\.[0-9]+)?') THEN 'negative'
                 ELSE 'not_a_number' END
  FROM timesheet_entries WHERE hours IS NULL OR NOT regexp_full_match(hours, '[0-9]+(\.[0-9]+)?')
