-- Per project: rows and distinct fingerprints the next load would append.
SELECT project_id, count(*) AS n_new_rows, count(DISTINCT sha) AS n_new_fingerprints
  FROM (SELECT project_id, sha256(concat_ws('||', hours, billabe, member_name, work_type, work_role, CAST(agreement_id AS VARCHAR), agreement_name, CAST(project_id AS VARCHAR), project_name, phase_name, refresh_date_time)) AS sha FROM project_time) s
 WHERE sha NOT IN (SELECT Project_time_Data_sha FROM project_time_history WHERE Project_time_Data_sha IS NOT NULL)
 GROUP BY project_id
