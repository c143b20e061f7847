-- Scorecard date texts that are not yyyy-MM-dd naming a real day.
SELECT id, 'project_start_date' AS column_name, project_start_date AS value FROM project_scorecard WHERE project_start_date IS NOT NULL AND NOT coalesce(regexp_full_match(project_start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND strftime(try_strptime(project_start_date, '%Y-%m-%d'), '%Y-%m-%d') = project_start_date, false)
UNION ALL
SELECT id, 'project_end_date' AS column_name, project_end_date AS value FROM project_scorecard WHERE project_end_date IS NOT NULL AND NOT coalesce(regexp_full_match(project_end_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND strftime(try_strptime(project_end_date, '%Y-%m-%d'), '%Y-%m-%d') = project_end_date, false)
UNION ALL
SELECT id, 'new_target_cert_date' AS column_name, new_target_cert_date AS value FROM project_scorecard WHERE new_target_cert_date IS NOT NULL AND NOT coalesce(regexp_full_match(new_target_cert_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND strftime(try_strptime(new_target_cert_date, '%Y-%m-%d'), '%Y-%m-%d') = new_target_cert_date, false)
UNION ALL
SELECT id, 'contract_expiration_date' AS column_name, contract_expiration_date AS value FROM project_scorecard WHERE contract_expiration_date IS NOT NULL AND NOT coalesce(regexp_full_match(contract_expiration_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND strftime(try_strptime(contract_expiration_date, '%Y-%m-%d'), '%Y-%m-%d') = contract_expiration_date, false)
