-- The incremental load over rows extracted after the mark (the latest load instant).
SELECT Project_time_Data_sha, hours, billabe, member_name, work_type, work_role, agreement_id, agreement_name, project_id, project_name, phase_name, refresh_date_time, TIMESTAMPTZ '2024-01-01 00:00:00+00' AS insert_date
  FROM (SELECT *, sha256(concat_ws('||', hours, billabe, member_name, work_type, work_role, CAST(agreement_id AS VARCHAR), agreement_name, CAST(project_id AS VARCHAR), project_name, phase_name, refresh_date_time)) AS Project_time_Data_sha FROM project_time
         WHERE extracted_at > (SELECT max(insert_date) FROM project_time_history)) s
 WHERE Project_time_Data_sha NOT IN (SELECT Project_time_Data_sha FROM project_time_history WHERE Project_time_Data_sha IS NOT NULL)
