-- Each type spelling in either table, normalized, with row counts per table.
WITH t AS (SELECT config_type AS raw_type FROM configurations
           UNION SELECT config_type FROM configuration_questions)
SELECT raw_type,
       upper(regexp_replace(raw_type, '^\s+|\s+$', '', 'g')) AS normalized_type,
       (SELECT count(*) FROM configurations c WHERE c.config_type IS NOT DISTINCT FROM t.raw_type) AS n_configs,
       (SELECT count(*) FROM configuration_questions c WHERE c.config_type IS NOT DISTINCT FROM t.raw_type) AS n_questions,
       coalesce(raw_type = 'ACE', false) AS used_by_ace_load
  FROM t
