-- Each stored ACE fingerprint once, from its earliest copy, with the number of copies.
SELECT ace_config_sha, config_id, config_name, site_id, site_name, status, additional_data, question, answer, config_type, insert_date, n_copies
  FROM (SELECT *, row_number() OVER (PARTITION BY ace_config_sha ORDER BY insert_date, config_id ASC NULLS FIRST, config_name ASC NULLS FIRST, site_id ASC NULLS FIRST, site_name ASC NULLS FIRST, status ASC NULLS FIRST, additional_data ASC NULLS FIRST, question ASC NULLS FIRST, answer ASC NULLS FIRST, config_type ASC NULLS FIRST) AS rn,
               count(*) OVER (PARTITION BY ace_config_sha) AS n_copies
          FROM ace_config_history) h
 WHERE rn = 1
