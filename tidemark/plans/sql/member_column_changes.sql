-- Staff columns whose current value differs from the latest stored version.
WITH h AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY member_identifier
                  ORDER BY insert_date DESC, memberlist_sha DESC, member_identifier DESC NULLS LAST, first_name DESC NULLS LAST, last_name DESC NULLS LAST, inactive DESC NULLS LAST, location DESC NULLS LAST, type DESC NULLS LAST, role_id DESC NULLS LAST, work_role DESC NULLS LAST, department DESC NULLS LAST, time_approver DESC NULLS LAST, exp_approver DESC NULLS LAST, utilization DESC NULLS LAST, report_card DESC NULLS LAST, mobile DESC NULLS LAST, last_login DESC NULLS LAST, reports_to DESC NULLS LAST, member_recid DESC NULLS LAST, authentication_type DESC NULLS LAST, doj DESC NULLS LAST, title DESC NULLS LAST, country DESC NULLS LAST) AS rn
                  FROM member_list_history) x WHERE rn = 1),
     s AS (SELECT DISTINCT member_identifier, first_name, last_name, inactive, location, type, role_id, work_role, department, time_approver, exp_approver, utilization, report_card, mobile, last_login, reports_to, member_recid, authentication_type, doj, title, country FROM member_list)
SELECT s.member_identifier, 'first_name' AS column_name, CAST(h.first_name AS VARCHAR) AS old_value, CAST(s.first_name AS VARCHAR) AS new_value FROM s JOIN h ON s.member_identifier = h.member_identifier WHERE s.first_name IS DISTINCT FROM h.first_name
UNION ALL
SELECT s.member_identifier, 'last_name' AS column_name, CAST(h.last_name AS VARCHAR) AS old_value, CAST(s.last_name AS VARCHAR) AS new_value FROM s JOIN h ON s.member_identifier = h.member_identifier WHERE s.last_name IS DISTINCT FROM h.last_name
UNION ALL
SELECT s.member_identifier, 'inactive' AS column_name, CAST(h.inactive AS VARCHAR) AS old_value, CAST(s.inactive AS VARCHAR) AS new_value FROM s JOIN h ON s.member_identifier = h.member_identifier WHERE s.inactive IS DISTINCT FROM h.inactive
UNION ALL
SELECT s.member_identifier, 'location' AS column_name, CAST(h.location AS VARCHAR) AS old_value, CAST(s.location AS VARCHAR) AS new_value FROM s JOIN h ON s.member_identifier = h.member_identifier WHERE s.location IS DISTINCT FROM h.location
UNION ALL
SELECT s.member_identifier, 'type' AS column_name, CAST(h.type AS VARCHAR) AS old_value, CAST(s.type AS VARCHAR) AS new_value FROM s JOIN h ON s.member_identifier = h.member_identifier WHERE s.type IS DISTINCT FROM h.type
UNION ALL
SELECT s.member_identifier, 'role_id' AS column_name, CAST(h.role_id AS VARCHAR) AS old_value, CAST(s.role_id AS VARCHAR) AS new_value FROM s JOIN h ON s.member_identifier = h.member_identifier WHERE s.role_id IS DISTINCT FROM h.role_id
UNION ALL
SELECT s.member_identifier, 'work_role' AS column_name, CAST(h.work_role AS VARCHAR) AS old_value, CAST(s.work_role AS VARCHAR) AS new_value FROM s JOIN h ON s.member_identifier = h.member_identifier WHERE s.work_role IS DISTINCT FROM h.work_role
UNION ALL
SELECT s.member_identifier, 'department' AS column_name, CAST(h.department AS VARCHAR) AS old_value, CAST(s.department AS VARCHAR) AS new_value FROM s JOIN h ON s.member_identifier = h.member_identifier WHERE s.department IS DISTINCT FROM h.department
UNION ALL
SELECT s.member_identifier, 'time_approver' AS column_name, CAST(h.time_approver AS VARCHAR) AS old_value, CAST(s.time_approver AS VARCHAR) AS new_value FROM s JOIN h ON s.member_identifier = h.member_identifier WHERE s.time_approver IS DISTINCT FROM h.time_approver
UNION ALL
SELECT s.member_identifier, 'exp_approver' AS column_name, CAST(h.exp_approver AS VARCHAR) AS old_value, CAST(s.exp_approver AS VARCHAR) AS new_value FROM s JOIN h ON s.member_identifier = h.member_identifier WHERE s.exp_approver IS DISTINCT FROM h.exp_approver
UNION ALL
SELECT s.member_identifier, 'utilization' AS column_name, CAST(h.utilization AS VARCHAR) AS old_value, CAST(s.utilization AS VARCHAR) AS new_value FROM s JOIN h ON s.member_identifier = h.member_identifier WHERE s.utilization IS DISTINCT FROM h.utilization
UNION ALL
SELECT s.member_identifier, 'report_card' AS column_name, CAST(h.report_card AS VARCHAR) AS old_value, CAST(s.report_card AS VARCHAR) AS new_value FROM s JOIN h ON s.member_identifier = h.member_identifier WHERE s.report_card IS DISTINCT FROM h.report_card
UNION ALL
SELECT s.member_identifier, 'mobile' AS column_name, CAST(h.mobile AS VARCHAR) AS old_value, CAST(s.mobile AS VARCHAR) AS new_value FROM s JOIN h ON s.member_identifier = h.member_identifier WHERE s.mobile IS DISTINCT FROM h.mobile
UNION ALL
SELECT s.member_identifier, 'last_login' AS column_name, CAST(h.last_login AS VARCHAR) AS old_value, CAST(s.last_login AS VARCHAR) AS new_value FROM s JOIN h ON s.member_identifier = h.member_identifier WHERE s.last_login IS DISTINCT FROM h.last_login
UNION ALL
SELECT s.member_identifier, 'reports_to' AS column_name, CAST(h.reports_to AS VARCHAR) AS old_value, CAST(s.reports_to AS VARCHAR) AS new_value FROM s JOIN h ON s.member_identifier = h.member_identifier WHERE s.reports_to IS DISTINCT FROM h.reports_to
UNION ALL
SELECT s.member_identifier, 'member_recid' AS column_name, CAST(h.member_recid AS VARCHAR) AS old_value, CAST(s.member_recid AS VARCHAR) AS new_value FROM s JOIN h ON s.member_identifier = h.member_identifier WHERE s.member_recid IS DISTINCT FROM h.member_recid
UNION ALL
SELECT s.member_identifier, 'authentication_type' AS column_name, CAST(h.authentication_type AS VARCHAR) AS old_value, CAST(s.authentication_type AS VARCHAR) AS new_value FROM s JOIN h ON s.member_identifier = h.member_identifier WHERE s.authentication_type IS DISTINCT FROM h.authentication_type
UNION ALL
SELECT s.member_identifier, 'doj' AS column_name, CAST(h.doj AS VARCHAR) AS old_value, CAST(s.doj AS VARCHAR) AS new_value FROM s JOIN h ON s.member_identifier = h.member_identifier WHERE s.doj IS DISTINCT FROM h.doj
UNION ALL
SELECT s.member_identifier, 'title' AS column_name, CAST(h.title AS VARCHAR) AS old_value, CAST(s.title AS VARCHAR) AS new_value FROM s JOIN h ON s.member_identifier = h.member_identifier WHERE s.title IS DISTINCT FROM h.title
UNION ALL
SELECT s.member_identifier, 'country' AS column_name, CAST(h.country AS VARCHAR) AS old_value, CAST(s.country AS VARCHAR) AS new_value FROM s JOIN h ON s.member_identifier = h.member_identifier WHERE s.country IS DISTINCT FROM h.country
