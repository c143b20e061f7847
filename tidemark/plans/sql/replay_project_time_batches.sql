-- Day-by-day replay: a row is appended on the first day its fingerprint appears, unless stored.
WITH p AS (SELECT *, sha256(concat_ws('||', hours, billabe, member_name, work_type, work_role, CAST(agreement_id AS VARCHAR), agreement_name, CAST(project_id AS VARCHAR), project_name, phase_name, refresh_date_time)) AS Project_time_Data_sha, CAST(timezone('UTC', extracted_at) AS DATE) AS d FROM project_time),
     f AS (SELECT * FROM p WHERE Project_time_Data_sha NOT IN (SELECT Project_time_Data_sha FROM project_time_history WHERE Project_time_Data_sha IS NOT NULL)),
     firsts AS (SELECT Project_time_Data_sha, min(d) AS fd FROM f GROUP BY Project_time_Data_sha)
SELECT f.Project_time_Data_sha, f.hours, f.billabe, f.member_name, f.work_type, f.work_role, f.agreement_id, f.agreement_name, f.project_id, f.project_name, f.phase_name, f.refresh_date_time, timezone('UTC', CAST(f.d + 1 AS TIMESTAMP)) AS insert_date
  FROM f JOIN firsts ON f.Project_time_Data_sha = firsts.Project_time_Data_sha AND f.d = firsts.fd
