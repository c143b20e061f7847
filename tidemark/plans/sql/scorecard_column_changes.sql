-- Columns whose current value differs from the latest stored version.
WITH h AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id
                  ORDER BY insert_date DESC, project_scorecard_sha DESC, company DESC NULLS LAST, sales_order_no DESC NULLS LAST, project_id DESC NULLS LAST, project_name DESC NULLS LAST, site DESC NULLS LAST, project_manager DESC NULLS LAST, project_type DESC NULLS LAST, project_start_date DESC NULLS LAST, project_end_date DESC NULLS LAST, actual_hours DESC NULLS LAST, project_board DESC NULLS LAST, project_status DESC NULLS LAST, acv DESC NULLS LAST, estimated_hours DESC NULLS LAST, actual_100p DESC NULLS LAST, assessor DESC NULLS LAST, first_or_recert DESC NULLS LAST, ticket_id DESC NULLS LAST, dashboard_id DESC NULLS LAST, dashboard_name DESC NULLS LAST, dashboard_status DESC NULLS LAST, gcoe_auditor DESC NULLS LAST, target_cert DESC NULLS LAST, new_target_cert_date DESC NULLS LAST, contract_expiration_date DESC NULLS LAST, created_at DESC NULLS LAST) AS rn
                  FROM project_scorecard_history) x WHERE rn = 1)
SELECT s.id, 'company' AS column_name, CAST(h.company AS VARCHAR) AS old_value, CAST(s.company AS VARCHAR) AS new_value FROM project_scorecard s JOIN h ON s.id = h.id WHERE s.company IS DISTINCT FROM h.company
UNION ALL
SELECT s.id, 'sales_order_no' AS column_name, CAST(h.sales_order_no AS VARCHAR) AS old_value, CAST(s.sales_order_no AS VARCHAR) AS new_value FROM project_scorecard s JOIN h ON s.id = h.id WHERE s.sales_order_no IS DISTINCT FROM h.sales_order_no
UNION ALL
SELECT s.id, 'project_id' AS column_name, CAST(h.project_id AS VARCHAR) AS old_value, CAST(s.project_id AS VARCHAR) AS new_value FROM project_scorecard s JOIN h ON s.id = h.id WHERE s.project_id IS DISTINCT FROM h.project_id
UNION ALL
SELECT s.id, 'project_name' AS column_name, CAST(h.project_name AS VARCHAR) AS old_value, CAST(s.project_name AS VARCHAR) AS new_value FROM project_scorecard s JOIN h ON s.id = h.id WHERE s.project_name IS DISTINCT FROM h.project_name
UNION ALL
SELECT s.id, 'site' AS column_name, CAST(h.site AS VARCHAR) AS old_value, CAST(s.site AS VARCHAR) AS new_value FROM project_scorecard s JOIN h ON s.id = h.id WHERE s.site IS DISTINCT FROM h.site
UNION ALL
SELECT s.id, 'project_manager' AS column_name, CAST(h.project_manager AS VARCHAR) AS old_value, CAST(s.project_manager AS VARCHAR) AS new_value FROM project_scorecard s JOIN h ON s.id = h.id WHERE s.project_manager IS DISTINCT FROM h.project_manager
UNION ALL
SELECT s.id, 'project_type' AS column_name, CAST(h.project_type AS VARCHAR) AS old_value, CAST(s.project_type AS VARCHAR) AS new_value FROM project_scorecard s JOIN h ON s.id = h.id WHERE s.project_type IS DISTINCT FROM h.project_type
UNION ALL
SELECT s.id, 'project_start_date' AS column_name, CAST(h.project_start_date AS VARCHAR) AS old_value, CAST(s.project_start_date AS VARCHAR) AS new_value FROM project_scorecard s JOIN h ON s.id = h.id WHERE s.project_start_date IS DISTINCT FROM h.project_start_date
UNION ALL
SELECT s.id, 'project_end_date' AS column_name, CAST(h.project_end_date AS VARCHAR) AS old_value, CAST(s.project_end_date AS VARCHAR) AS new_value FROM project_scorecard s JOIN h ON s.id = h.id WHERE s.project_end_date IS DISTINCT FROM h.project_end_date
UNION ALL
SELECT s.id, 'actual_hours' AS column_name, CAST(h.actual_hours AS VARCHAR) AS old_value, CAST(s.actual_hours AS VARCHAR) AS new_value FROM project_scorecard s JOIN h ON s.id = h.id WHERE s.actual_hours IS DISTINCT FROM h.actual_hours
UNION ALL
SELECT s.id, 'project_board' AS column_name, CAST(h.project_board AS VARCHAR) AS old_value, CAST(s.project_board AS VARCHAR) AS new_value FROM project_scorecard s JOIN h ON s.id = h.id WHERE s.project_board IS DISTINCT FROM h.project_board
UNION ALL
SELECT s.id, 'project_status' AS column_name, CAST(h.project_status AS VARCHAR) AS old_value, CAST(s.project_status AS VARCHAR) AS new_value FROM project_scorecard s JOIN h ON s.id = h.id WHERE s.project_status IS DISTINCT FROM h.project_status
UNION ALL
SELECT s.id, 'acv' AS column_name, CAST(h.acv AS VARCHAR) AS old_value, CAST(s.acv AS VARCHAR) AS new_value FROM project_scorecard s JOIN h ON s.id = h.id WHERE s.acv IS DISTINCT FROM h.acv
UNION ALL
SELECT s.id, 'estimated_hours' AS column_name, CAST(h.estimated_hours AS VARCHAR) AS old_value, CAST(s.estimated_hours AS VARCHAR) AS new_value FROM project_scorecard s JOIN h ON s.id = h.id WHERE s.estimated_hours IS DISTINCT FROM h.estimated_hours
UNION ALL
SELECT s.id, 'actual_100p' AS column_name, CAST(h.actual_100p AS VARCHAR) AS old_value, CAST(s.actual_100p AS VARCHAR) AS new_value FROM project_scorecard s JOIN h ON s.id = h.id WHERE s.actual_100p IS DISTINCT FROM h.actual_100p
UNION ALL
SELECT s.id, 'assessor' AS column_name, CAST(h.assessor AS VARCHAR) AS old_value, CAST(s.assessor AS VARCHAR) AS new_value FROM project_scorecard s JOIN h ON s.id = h.id WHERE s.assessor IS DISTINCT FROM h.assessor
UNION ALL
SELECT s.id, 'first_or_recert' AS column_name, CAST(h.first_or_recert AS VARCHAR) AS old_value, CAST(s.first_or_recert AS VARCHAR) AS new_value FROM project_scorecard s JOIN h ON s.id = h.id WHERE s.first_or_recert IS DISTINCT FROM h.first_or_recert
UNION ALL
SELECT s.id, 'ticket_id' AS column_name, CAST(h.ticket_id AS VARCHAR) AS old_value, CAST(s.ticket_id AS VARCHAR) AS new_value FROM project_scorecard s JOIN h ON s.id = h.id WHERE s.ticket_id IS DISTINCT FROM h.ticket_id
UNION ALL
SELECT s.id, 'dashboard_id' AS column_name, CAST(h.dashboard_id AS VARCHAR) AS old_value, CAST(s.dashboard_id AS VARCHAR) AS new_value FROM project_scorecard s JOIN h ON s.id = h.id WHERE s.dashboard_id IS DISTINCT FROM h.dashboard_id
UNION ALL
SELECT s.id, 'dashboard_name' AS column_name, CAST(h.dashboard_name AS VARCHAR) AS old_value, CAST(s.dashboard_name AS VARCHAR) AS new_value FROM project_scorecard s JOIN h ON s.id = h.id WHERE s.dashboard_name IS DISTINCT FROM h.dashboard_name
UNION ALL
SELECT s.id, 'dashboard_status' AS column_name, CAST(h.dashboard_status AS VARCHAR) AS old_value, CAST(s.dashboard_status AS VARCHAR) AS new_value FROM project_scorecard s JOIN h ON s.id = h.id WHERE s.dashboard_status IS DISTINCT FROM h.dashboard_status
UNION ALL
SELECT s.id, 'gcoe_auditor' AS column_name, CAST(h.gcoe_auditor AS VARCHAR) AS old_value, CAST(s.gcoe_auditor AS VARCHAR) AS new_value FROM project_scorecard s JOIN h ON s.id = h.id WHERE s.gcoe_auditor IS DISTINCT FROM h.gcoe_auditor
UNION ALL
SELECT s.id, 'target_cert' AS column_name, CAST(h.target_cert AS VARCHAR) AS old_value, CAST(s.target_cert AS VARCHAR) AS new_value FROM project_scorecard s JOIN h ON s.id = h.id WHERE s.target_cert IS DISTINCT FROM h.target_cert
UNION ALL
SELECT s.id, 'new_target_cert_date' AS column_name, CAST(h.new_target_cert_date AS VARCHAR) AS old_value, CAST(s.new_target_cert_date AS VARCHAR) AS new_value FROM project_scorecard s JOIN h ON s.id = h.id WHERE s.new_target_cert_date IS DISTINCT FROM h.new_target_cert_date
UNION ALL
SELECT s.id, 'contract_expiration_date' AS column_name, CAST(h.contract_expiration_date AS VARCHAR) AS old_value, CAST(s.contract_expiration_date AS VARCHAR) AS new_value FROM project_scorecard s JOIN h ON s.id = h.id WHERE s.contract_expiration_date IS DISTINCT FROM h.contract_expiration_date
UNION ALL
SELECT s.id, 'created_at' AS column_name, CAST(h.created_at AS VARCHAR) AS old_value, CAST(s.created_at AS VARCHAR) AS new_value FROM project_scorecard s JOIN h ON s.id = h.id WHERE s.created_at IS DISTINCT FROM h.created_at
