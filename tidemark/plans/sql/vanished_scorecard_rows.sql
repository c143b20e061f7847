-- Scorecard ids in the history but not in the source, with their latest stored status.
SELECT h.id, count(DISTINCT h.project_scorecard_sha) AS n_versions, max(h.insert_date) AS last_insert_date,
       (SELECT project_status FROM project_scorecard_history x WHERE x.id = h.id
         ORDER BY insert_date DESC, project_scorecard_sha DESC, project_status DESC NULLS LAST LIMIT 1) AS last_status
  FROM project_scorecard_history h
 WHERE h.id NOT IN (SELECT id FROM project_scorecard WHERE id IS NOT NULL)
 GROUP BY h.id
