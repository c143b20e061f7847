-- Incremental load with a fingerprint that leaves out refresh_date_time.
SELECT stable_sha, hours, billabe, member_name, work_type, work_role, agreement_id, agreement_name, project_id, project_name, phase_name, refresh_date_time, TIMESTAMPTZ '2024-01-01 00:00:00+00' AS insert_date
  FROM (SELECT *, sha256(concat_ws('||', hours, billabe, member_name, work_type, work_role, CAST(agreement_id AS VARCHAR), agreement_name, CAST(project_id AS VARCHAR), project_name, phase_name)) AS stable_sha FROM project_time) s
 WHERE stable_sha NOT IN (SELECT sha256(concat_ws('||', hours, billabe, member_name, work_type, work_role, CAST(agreement_id AS VARCHAR), agreement_name, CAST(project_id AS VARCHAR), project_name, phase_name)) FROM project_time_history)
