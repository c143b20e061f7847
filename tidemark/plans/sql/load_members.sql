-- Source rows whose fingerprint the history does not hold, stamped with the load instant.
SELECT memberlist_sha, member_identifier, first_name, last_name, inactive, location, type, role_id, work_role, department, time_approver, exp_approver, utilization, report_card, mobile, last_login, reports_to, member_recid, authentication_type, doj, title, country, TIMESTAMPTZ '2024-01-01 00:00:00+00' AS insert_date
  FROM (SELECT *, sha256(concat_ws('||', member_identifier, first_name, last_name, inactive, location, type, CAST(role_id AS VARCHAR), work_role, department, time_approver, exp_approver, utilization, report_card, mobile, last_login, reports_to, CAST(member_recid AS VARCHAR), authentication_type, doj, title, country)) AS memberlist_sha FROM member_list) s
 WHERE memberlist_sha NOT IN (SELECT memberlist_sha FROM member_list_history WHERE memberlist_sha IS NOT NULL)
