WITH RECURSIVE staff AS (SELECT DISTINCT member_identifier AS m, reports_to AS boss FROM member_list),
above AS (
    SELECT s.m, s.boss FROM staff s JOIN staff b ON b.m = s.boss
    UNION
    SELECT a.m, s.boss FROM above a JOIN staff s ON s.m = a.boss JOIN staff b ON b.m = s.boss),
latest AS (
    SELECT * FROM timesheet_entries QUALIFY row_number() OVER (PARTITION BY time_entry_id
        ORDER BY loaded_at DESC NULLS LAST, member_identifier DESC NULLS LAST, hours DESC NULLS LAST) = 1),
booked AS (SELECT member_identifier AS m, sum(CASE WHEN regexp_full_match(trim(hours, ' '), '[0-9]{1,9}(\.[0-9]{1,4})?') THEN CAST(trim(hours, ' ') AS DECIMAL(38, 4)) END) AS h FROM latest GROUP BY 1)
SELECT a.boss AS member_identifier, count(*) FILTER (s.boss = a.boss) AS n_direct, count(*) AS n_team, coalesce(sum(h), 0) AS team_hours
FROM above a JOIN staff s ON s.m = a.m LEFT JOIN booked b ON b.m = a.m WHERE a.m <> a.boss GROUP BY a.boss
