-- Mapped rows occurring two or more times in the batch.
SELECT hours, billabe, member_name, work_type, work_role, agreement_id, agreement_name, project_id, project_name, phase_name, refresh_date_time, count(*) AS n_copies, min(report_row_id) AS min_report_row_id
  FROM project_time GROUP BY hours, billabe, member_name, work_type, work_role, agreement_id, agreement_name, project_id, project_name, phase_name, refresh_date_time HAVING count(*) >= 2
