-- Incremental load with a fingerprint that leaves out last_login.
SELECT stable_sha, member_identifier, first_name, last_name, inactive, location, type, role_id, work_role, department, time_approver, exp_approver, utilization, report_card, mobile, last_login, reports_to, member_recid, authentication_type, doj, title, country, TIMESTAMPTZ '2024-01-01 00:00:00+00' AS insert_date
  FROM (SELECT *, sha256(concat_ws('||', member_identifier, first_name, last_name, inactive, location, type, CAST(role_id AS VARCHAR), work_role, department, time_approver, exp_approver, utilization, report_card, mobile, reports_to, CAST(member_recid AS VARCHAR), authentication_type, doj, title, country)) AS stable_sha FROM member_list) s
 WHERE stable_sha NOT IN (SELECT sha256(concat_ws('||', member_identifier, first_name, last_name, inactive, location, type, CAST(role_id AS VARCHAR), work_role, department, time_approver, exp_approver, utilization, report_card, mobile, reports_to, CAST(member_recid AS VARCHAR), authentication_type, doj, title, country)) FROM member_list_history)
