-- First run (no mark): every entry, with the greatest load instant as the next mark.
SELECT *, (SELECT max(loaded_at) FROM timesheet_entries) AS next_mark FROM timesheet_entries
