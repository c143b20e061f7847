-- Fingerprints stored in two or more rows, per history table.
SELECT 'project_time_history' AS history_table, Project_time_Data_sha AS sha, count(*) AS n_rows, count(DISTINCT insert_date) AS n_loads FROM project_time_history GROUP BY Project_time_Data_sha HAVING count(*) >= 2
UNION ALL
SELECT 'member_list_history' AS history_table, memberlist_sha AS sha, count(*) AS n_rows, count(DISTINCT insert_date) AS n_loads FROM member_list_history GROUP BY memberlist_sha HAVING count(*) >= 2
UNION ALL
SELECT 'project_scorecard_history' AS history_table, project_scorecard_sha AS sha, count(*) AS n_rows, count(DISTINCT insert_date) AS n_loads FROM project_scorecard_history GROUP BY project_scorecard_sha HAVING count(*) >= 2
UNION ALL
SELECT 'ace_config_history' AS history_table, ace_config_sha AS sha, count(*) AS n_rows, count(DISTINCT insert_date) AS n_loads FROM ace_config_history GROUP BY ace_config_sha HAVING count(*) >= 2
