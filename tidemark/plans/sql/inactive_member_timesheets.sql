-- Time booked by members the staff list marks inactive.
WITH i AS (SELECT member_recid AS member_id, min(member_identifier) AS member_identifier
             FROM member_list WHERE lower(inactive) = 'true' GROUP BY member_recid)
SELECT t.member_id, i.member_identifier, count(*) AS n_rows, min(t.date) AS first_date, max(t.date) AS last_date
  FROM timesheet_entries t JOIN i ON t.member_id = i.member_id
 GROUP BY t.member_id, i.member_identifier
