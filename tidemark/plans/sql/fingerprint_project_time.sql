-- The fingerprint of every raw project-time row.
SELECT report_row_id, sha256(concat_ws('||', hours, billabe, member_name, work_type, work_role, CAST(agreement_id AS VARCHAR), agreement_name, CAST(project_id AS VARCHAR), project_name, phase_name, refresh_date_time)) AS Project_time_Data_sha FROM project_time
