-- Rows at or below the mark (the latest load instant) whose fingerprint is not stored.
SELECT report_row_id, extracted_at, Project_time_Data_sha
  FROM (SELECT report_row_id, extracted_at, sha256(concat_ws('||', hours, billabe, member_name, work_type, work_role, CAST(agreement_id AS VARCHAR), agreement_name, CAST(project_id AS VARCHAR), project_name, phase_name, refresh_date_time)) AS Project_time_Data_sha FROM project_time) p
 WHERE extracted_at <= (SELECT max(insert_date) FROM project_time_history)
   AND Project_time_Data_sha NOT IN (SELECT Project_time_Data_sha FROM project_time_history WHERE Project_time_Data_sha IS NOT NULL)
