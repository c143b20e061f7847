-- Declared against stored columns of each raw source.
WITH d(source_table, column_name, declared_type) AS (VALUES ('project_time', 'hours', 'string'), ('project_time', 'billabe', 'string'), ('project_time', 'member_name', 'string'), ('project_time', 'work_type', 'string'), ('project_time', 'work_role', 'string'), ('project_time', 'agreement_id', 'bigint'), ('project_time', 'agreement_name', 'string'), ('project_time', 'project_id', 'bigint'), ('project_time', 'project_name', 'string'), ('project_time', 'phase_name', 'string'), ('project_time', 'refresh_date_time', 'string'), ('member_list', 'member_identifier', 'string'), ('member_list', 'first_name', 'string'), ('member_list', 'last_name', 'string'), ('member_list', 'inactive', 'string'), ('member_list', 'location', 'string'), ('member_list', 'type', 'string'), ('member_list', 'role_id', 'bigint'), ('member_list', 'work_role', 'string'), ('member_list', 'department', 'string'), ('member_list', 'time_approver', 'string'), ('member_list', 'exp_approver', 'string'), ('member_list', 'utilization', 'string'), ('member_list', 'report_card', 'string'), ('member_list', 'mobile', 'string'), ('member_list', 'last_login', 'string'), ('member_list', 'reports_to', 'string'), ('member_list', 'member_recid', 'bigint'), ('member_list', 'authentication_type', 'string'), ('member_list', 'doj', 'string'), ('member_list', 'title', 'string'), ('member_list', 'country', 'string'), ('project_scorecard', 'id', 'bigint'), ('project_scorecard', 'company', 'string'), ('project_scorecard', 'sales_order_no', 'string'), ('project_scorecard', 'project_id', 'bigint'), ('project_scorecard', 'project_name', 'string'), ('project_scorecard', 'site', 'string'), ('project_scorecard', 'project_manager', 'string'), ('project_scorecard', 'project_type', 'string'), ('project_scorecard', 'project_start_date', 'string'), ('project_scorecard', 'project_end_date', 'string'), ('project_scorecard', 'actual_hours', 'string'), ('project_scorecard', 'project_board', 'string'), ('project_scorecard', 'project_status', 'string'), ('project_scorecard', 'acv', 'string'), ('project_scorecard', 'estimated_hours', 'string'), ('project_scorecard', 'actual_100p', 'string'), ('project_scorecard', 'assessor', 'string'), ('project_scorecard', 'first_or_recert', 'string'), ('project_scorecard', 'ticket_id', 'bigint'), ('project_scorecard', 'dashboard_id', 'bigint'), ('project_scorecard', 'dashboard_name', 'string'), ('project_scorecard', 'dashboard_status', 'string'), ('project_scorecard', 'gcoe_auditor', 'string'), ('project_scorecard', 'target_cert', 'string'), ('project_scorecard', 'new_target_cert_date', 'string'), ('project_scorecard', 'contract_expiration_date', 'string'), ('project_scorecard', 'created_at', 'date'), ('configurations', 'config_id', 'bigint'), ('configurations', 'dash_config_name', 'string'), ('configurations', 'site_id', 'bigint'), ('configurations', 'site_name', 'string'), ('configurations', 'status', 'string'), ('configurations', 'additional_data', 'string'), ('configurations', 'config_type', 'string'), ('configuration_questions', 'config_id', 'bigint'), ('configuration_questions', 'config_type', 'string'), ('configuration_questions', 'question', 'string'), ('configuration_questions', 'answer', 'string'), ('timesheet_entries', 'date', 'date'), ('timesheet_entries', 'gcoe', 'string'), ('timesheet_entries', 'notes', 'string'), ('timesheet_entries', 'cert_date', 'date'), ('timesheet_entries', 'member_identifier', 'string'), ('timesheet_entries', 'vertical', 'string'), ('timesheet_entries', 'company_identifier', 'string'), ('timesheet_entries', 'time_entry_id', 'bigint'), ('timesheet_entries', 'subtype', 'string'), ('timesheet_entries', 'dashboard_status', 'string'), ('timesheet_entries', 'ticket_status', 'string'), ('timesheet_entries', 'member_id', 'bigint'), ('timesheet_entries', 'summary', 'string'), ('timesheet_entries', 'hours', 'string'), ('timesheet_entries', 'dashboard_name', 'string'), ('timesheet_entries', 'target_cert_date', 'date'), ('timesheet_entries', 'workrole', 'string'), ('timesheet_entries', 'worktype', 'string'), ('timesheet_entries', 'ticket_id', 'bigint'), ('timesheet_entries', 'member_name', 'string'), ('timesheet_entries', 'site_name', 'string'), ('timesheet_entries', 'chargetotype', 'string'), ('timesheet_entries', 'company_name', 'string'), ('timesheet_entries', 'site_id', 'bigint'), ('timesheet_entries', 'admin_charge_code', 'string'), ('timesheet_entries', 'board', 'string')),
     f AS (SELECT table_name AS source_table, column_name,
                  CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int'
                                 WHEN 'DATE' THEN 'date' WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp'
                                 WHEN 'BLOB' THEN 'binary' WHEN 'DOUBLE' THEN 'double' WHEN 'BOOLEAN' THEN 'boolean'
                                 ELSE lower(data_type) END AS found_type
             FROM information_schema.columns WHERE table_name IN ('project_time', 'member_list', 'project_scorecard', 'configurations', 'configuration_questions', 'timesheet_entries'))
SELECT coalesce(d.source_table, f.source_table) AS source_table, coalesce(d.column_name, f.column_name) AS column_name,
       d.declared_type, f.found_type,
       CASE WHEN f.found_type IS NULL THEN 'missing' WHEN d.declared_type IS NULL THEN 'extra'
            WHEN d.declared_type = f.found_type THEN 'ok' ELSE 'type_mismatch' END AS status
  FROM d FULL JOIN f ON d.source_table = f.source_table AND d.column_name = f.column_name
