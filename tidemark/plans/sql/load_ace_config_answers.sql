-- Flattened ACE rows whose fingerprint the ACE history lacks.
SELECT ace_config_sha, config_id, config_name, site_id, site_name, status, additional_data, question, answer, config_type, TIMESTAMPTZ '2024-01-01 00:00:00+00' AS insert_date
  FROM (SELECT *, sha256(concat_ws('||', CAST(config_id AS VARCHAR), config_name, CAST(site_id AS VARCHAR), site_name, status, additional_data, question, answer, config_type)) AS ace_config_sha FROM (SELECT c.config_id, c.dash_config_name AS config_name, c.site_id, c.site_name, c.status,
       c.additional_data, q.question, q.answer, c.config_type
  FROM configurations c
  LEFT JOIN configuration_questions q ON c.config_id = q.config_id AND c.config_type = q.config_type
 WHERE c.config_type = 'ACE') j) s
 WHERE ace_config_sha NOT IN (SELECT ace_config_sha FROM ace_config_history WHERE ace_config_sha IS NOT NULL)
