-- Stored fingerprints no current source row reproduces.
SELECT Project_time_Data_sha, count(*) AS n_rows, min(insert_date) AS first_insert_date, max(insert_date) AS last_insert_date
  FROM project_time_history
 WHERE Project_time_Data_sha NOT IN (SELECT sha256(concat_ws('||', hours, billabe, member_name, work_type, work_role, CAST(agreement_id AS VARCHAR), agreement_name, CAST(project_id AS VARCHAR), project_name, phase_name, refresh_date_time)) FROM project_time)
 GROUP BY Project_time_Data_sha
