-- Rows and distinct fingerprints per load instant, per history table.
SELECT 'project_time_history' AS history_table, insert_date, count(*) AS n_rows, count(DISTINCT Project_time_Data_sha) AS n_distinct_sha FROM project_time_history GROUP BY insert_date
UNION ALL
SELECT 'member_list_history' AS history_table, insert_date, count(*) AS n_rows, count(DISTINCT memberlist_sha) AS n_distinct_sha FROM member_list_history GROUP BY insert_date
UNION ALL
SELECT 'project_scorecard_history' AS history_table, insert_date, count(*) AS n_rows, count(DISTINCT project_scorecard_sha) AS n_distinct_sha FROM project_scorecard_history GROUP BY insert_date
UNION ALL
SELECT 'ace_config_history' AS history_table, insert_date, count(*) AS n_rows, count(DISTINCT ace_config_sha) AS n_distinct_sha FROM ace_config_history GROUP BY insert_date
