-- Configurations with no question of equal id and type.
SELECT c.config_id, c.config_type,
       (SELECT count(*) FROM configuration_questions q
         WHERE q.config_id = c.config_id
           AND (q.config_type IS DISTINCT FROM c.config_type OR q.config_type IS NULL)) AS n_other_type
  FROM configurations c
 WHERE NOT EXISTS (SELECT 1 FROM configuration_questions q
                    WHERE q.config_id = c.config_id AND q.config_type = c.config_type)
