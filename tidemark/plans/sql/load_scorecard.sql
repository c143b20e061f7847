-- Source rows whose fingerprint the history does not hold, stamped with the load instant.
SELECT project_scorecard_sha, id, company, sales_order_no, project_id, project_name, site, project_manager, project_type, project_start_date, project_end_date, actual_hours, project_board, project_status, acv, estimated_hours, actual_100p, assessor, first_or_recert, ticket_id, dashboard_id, dashboard_name, dashboard_status, gcoe_auditor, target_cert, new_target_cert_date, contract_expiration_date, created_at, TIMESTAMPTZ '2024-01-01 00:00:00+00' AS insert_date
  FROM (SELECT *, sha256(concat_ws('||', CAST(id AS VARCHAR), company, sales_order_no, CAST(project_id AS VARCHAR), project_name, site, project_manager, project_type, project_start_date, project_end_date, actual_hours, project_board, project_status, acv, estimated_hours, actual_100p, assessor, first_or_recert, CAST(ticket_id AS VARCHAR), CAST(dashboard_id AS VARCHAR), dashboard_name, dashboard_status, gcoe_auditor, target_cert, new_target_cert_date, contract_expiration_date, CAST(created_at AS VARCHAR))) AS project_scorecard_sha FROM project_scorecard) s
 WHERE project_scorecard_sha NOT IN (SELECT project_scorecard_sha FROM project_scorecard_history WHERE project_scorecard_sha IS NOT NULL)
