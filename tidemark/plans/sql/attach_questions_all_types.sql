-- Every configuration with its questions of the same id and type.
SELECT c.config_id, c.dash_config_name AS config_name, c.site_id, c.site_name, c.status, c.additional_data,
       q.question, q.answer, c.config_type, q.answer_id
  FROM configurations c
  LEFT JOIN configuration_questions q ON c.config_id = q.config_id AND c.config_type = q.config_type
