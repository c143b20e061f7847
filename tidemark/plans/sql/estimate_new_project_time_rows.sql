-- The exact counts the estimate approximates.
SELECT (SELECT count(*) FROM project_time) AS source_rows,
       CAST(count(*) AS DOUBLE) AS est_new_rows
  FROM project_time
 WHERE sha256(concat_ws('||', hours, billabe, member_name, work_type, work_role, CAST(agreement_id AS VARCHAR), agreement_name, CAST(project_id AS VARCHAR), project_name, phase_name, refresh_date_time)) NOT IN (SELECT Project_time_Data_sha FROM project_time_history WHERE Project_time_Data_sha IS NOT NULL)
