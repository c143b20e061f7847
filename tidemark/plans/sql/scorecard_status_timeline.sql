-- Status steps per scorecard id: the first step and every change.
WITH r AS (SELECT id, insert_date, project_status,
                  row_number() OVER (PARTITION BY id, insert_date
                                     ORDER BY project_scorecard_sha DESC, project_status DESC NULLS LAST) AS rn
             FROM project_scorecard_history),
     s AS (SELECT id, insert_date, project_status AS new_status,
                  lag(project_status) OVER (PARTITION BY id ORDER BY insert_date) AS old_status,
                  row_number() OVER (PARTITION BY id ORDER BY insert_date) AS k
             FROM r WHERE rn = 1)
SELECT id, insert_date, old_status, new_status FROM s
 WHERE k = 1 OR old_status IS DISTINCT FROM new_status
