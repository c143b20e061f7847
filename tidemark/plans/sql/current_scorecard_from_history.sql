-- The latest stored version of each scorecard id, with its number of versions.
SELECT project_scorecard_sha, id, company, sales_order_no, project_id, project_name, site, project_manager, project_type, project_start_date, project_end_date, actual_hours, project_board, project_status, acv, estimated_hours, actual_100p, assessor, first_or_recert, ticket_id, dashboard_id, dashboard_name, dashboard_status, gcoe_auditor, target_cert, new_target_cert_date, contract_expiration_date, created_at, insert_date, n_versions
  FROM (SELECT *, row_number() OVER (PARTITION BY id
                                     ORDER BY insert_date DESC, project_scorecard_sha DESC, company DESC NULLS LAST, sales_order_no DESC NULLS LAST, project_id DESC NULLS LAST, project_name DESC NULLS LAST, site DESC NULLS LAST, project_manager DESC NULLS LAST, project_type DESC NULLS LAST, project_start_date DESC NULLS LAST, project_end_date DESC NULLS LAST, actual_hours DESC NULLS LAST, project_board DESC NULLS LAST, project_status DESC NULLS LAST, acv DESC NULLS LAST, estimated_hours DESC NULLS LAST, actual_100p DESC NULLS LAST, assessor DESC NULLS LAST, first_or_recert DESC NULLS LAST, ticket_id DESC NULLS LAST, dashboard_id DESC NULLS LAST, dashboard_name DESC NULLS LAST, dashboard_status DESC NULLS LAST, gcoe_auditor DESC NULLS LAST, target_cert DESC NULLS LAST, new_target_cert_date DESC NULLS LAST, contract_expiration_date DESC NULLS LAST, created_at DESC NULLS LAST) AS rn,
               count(DISTINCT project_scorecard_sha) OVER (PARTITION BY id) AS n_versions
          FROM project_scorecard_history) h
 WHERE rn = 1
