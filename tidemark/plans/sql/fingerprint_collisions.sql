-- Fingerprints carried by two or more distinct mapped rows.
SELECT sha AS Project_time_Data_sha, count(*) AS n_variants, sum(n) AS n_rows
  FROM (SELECT sha256(concat_ws('||', hours, billabe, member_name, work_type, work_role, CAST(agreement_id AS VARCHAR), agreement_name, CAST(project_id AS VARCHAR), project_name, phase_name, refresh_date_time)) AS sha, count(*) AS n FROM project_time GROUP BY hours, billabe, member_name, work_type, work_role, agreement_id, agreement_name, project_id, project_name, phase_name, refresh_date_time) v
 GROUP BY sha HAVING count(*) >= 2
