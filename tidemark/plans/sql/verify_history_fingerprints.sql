-- History rows whose stored fingerprint differs from the recomputed one.
SELECT * FROM (SELECT 'project_time_history' AS history_table, Project_time_Data_sha AS stored_sha, sha256(concat_ws('||', hours, billabe, member_name, work_type, work_role, CAST(agreement_id AS VARCHAR), agreement_name, CAST(project_id AS VARCHAR), project_name, phase_name, refresh_date_time)) AS recomputed_sha, insert_date FROM project_time_history) x WHERE stored_sha IS DISTINCT FROM recomputed_sha
UNION ALL
SELECT * FROM (SELECT 'member_list_history' AS history_table, memberlist_sha AS stored_sha, sha256(concat_ws('||', member_identifier, first_name, last_name, inactive, location, type, CAST(role_id AS VARCHAR), work_role, department, time_approver, exp_approver, utilization, report_card, mobile, last_login, reports_to, CAST(member_recid AS VARCHAR), authentication_type, doj, title, country)) AS recomputed_sha, insert_date FROM member_list_history) x WHERE stored_sha IS DISTINCT FROM recomputed_sha
UNION ALL
SELECT * FROM (SELECT 'project_scorecard_history' AS history_table, project_scorecard_sha AS stored_sha, sha256(concat_ws('||', CAST(id AS VARCHAR), company, sales_order_no, CAST(project_id AS VARCHAR), project_name, site, project_manager, project_type, project_start_date, project_end_date, actual_hours, project_board, project_status, acv, estimated_hours, actual_100p, assessor, first_or_recert, CAST(ticket_id AS VARCHAR), CAST(dashboard_id AS VARCHAR), dashboard_name, dashboard_status, gcoe_auditor, target_cert, new_target_cert_date, contract_expiration_date, CAST(created_at AS VARCHAR))) AS recomputed_sha, insert_date FROM project_scorecard_history) x WHERE stored_sha IS DISTINCT FROM recomputed_sha
UNION ALL
SELECT * FROM (SELECT 'ace_config_history' AS history_table, ace_config_sha AS stored_sha, sha256(concat_ws('||', CAST(config_id AS VARCHAR), config_name, CAST(site_id AS VARCHAR), site_name, status, additional_data, question, answer, config_type)) AS recomputed_sha, insert_date FROM ace_config_history) x WHERE stored_sha IS DISTINCT FROM recomputed_sha
