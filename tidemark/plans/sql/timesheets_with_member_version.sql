WITH asked AS (SELECT DISTINCT member_identifier, date FROM timesheet_entries),
found AS (
    SELECT a.member_identifier, a.date, h.memberlist_sha, h.insert_date AS version_date, h.department, h.work_role
    FROM asked a JOIN member_list_history h ON h.member_identifier = a.member_identifier
        AND h.insert_date < CAST(a.date + 1 AS TIMESTAMP) AT TIME ZONE 'UTC'
    QUALIFY row_number() OVER (PARTITION BY a.member_identifier, a.date ORDER BY h.insert_date DESC, h.memberlist_sha DESC NULLS LAST,
        h.department DESC NULLS LAST, h.work_role DESC NULLS LAST) = 1)
SELECT t.time_entry_id, t.loaded_at, t.date, t.member_identifier, t.vertical, t.hours, f.memberlist_sha, f.version_date, f.department, f.work_role
FROM timesheet_entries t LEFT JOIN found f ON f.member_identifier = t.member_identifier AND f.date = t.date
