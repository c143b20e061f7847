-- Timesheet member ids matching no staff record.
SELECT member_id, count(*) AS n_rows, min(member_identifier) AS any_member_identifier
  FROM timesheet_entries
 WHERE member_id IS NULL OR member_id NOT IN (SELECT member_recid FROM member_list WHERE member_recid IS NOT NULL)
 GROUP BY member_id
