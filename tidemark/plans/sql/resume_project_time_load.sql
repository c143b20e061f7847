-- After a stopped run appended the new rows of even report_row_id: the rest of the new rows.
WITH s AS (SELECT *, sha256(concat_ws('||', hours, billabe, member_name, work_type, work_role, CAST(agreement_id AS VARCHAR), agreement_name, CAST(project_id AS VARCHAR), project_name, phase_name, refresh_date_time)) AS Project_time_Data_sha FROM project_time),
     n AS (SELECT * FROM s WHERE Project_time_Data_sha NOT IN (SELECT Project_time_Data_sha FROM project_time_history WHERE Project_time_Data_sha IS NOT NULL))
SELECT Project_time_Data_sha, hours, billabe, member_name, work_type, work_role, agreement_id, agreement_name, project_id, project_name, phase_name, refresh_date_time, TIMESTAMPTZ '2024-01-01 00:00:00+00' AS insert_date FROM n
 WHERE Project_time_Data_sha NOT IN (SELECT Project_time_Data_sha FROM n WHERE report_row_id % 2 = 0)
