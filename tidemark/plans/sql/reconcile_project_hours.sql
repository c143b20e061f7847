WITH booked AS (SELECT project_id, CASE WHEN regexp_full_match(trim(hours, ' '), '[0-9]{1,9}(\.[0-9]{1,4})?') THEN CAST(trim(hours, ' ') AS DECIMAL(38, 4)) END AS h FROM project_time WHERE project_id IS NOT NULL),
planned AS (SELECT project_id, CASE WHEN regexp_full_match(trim(actual_hours, ' '), '[0-9]{1,9}(\.[0-9]{1,4})?') THEN CAST(trim(actual_hours, ' ') AS DECIMAL(38, 4)) END AS a, CASE WHEN regexp_full_match(trim(estimated_hours, ' '), '[0-9]{1,9}(\.[0-9]{1,4})?') THEN CAST(trim(estimated_hours, ' ') AS DECIMAL(38, 4)) END AS e FROM project_scorecard WHERE project_id IS NOT NULL),
b AS (SELECT project_id, sum(h) AS booked_hours, count(*) - count(h) AS n_unread FROM booked GROUP BY project_id),
p AS (SELECT project_id, sum(a) AS scorecard_hours, sum(e) AS estimated_hours FROM planned GROUP BY project_id)
SELECT project_id, booked_hours, scorecard_hours, estimated_hours, booked_hours - scorecard_hours AS difference, coalesce(n_unread, 0) AS n_unread
FROM b FULL JOIN p USING (project_id)
