-- Questions no configuration matches on id and type, with the reason.
SELECT q.answer_id, q.config_id, q.config_type,
       CASE WHEN EXISTS (SELECT 1 FROM configurations c WHERE c.config_id = q.config_id)
            THEN 'type_mismatch' ELSE 'no_config' END AS reason
  FROM configuration_questions q
 WHERE NOT EXISTS (SELECT 1 FROM configurations c
                    WHERE c.config_id = q.config_id AND c.config_type = q.config_type)
