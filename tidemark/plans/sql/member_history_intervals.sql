-- One row per stored member version with its validity interval.
WITH v AS (SELECT member_identifier, memberlist_sha, min(insert_date) AS valid_from, count(*) AS n_rows
             FROM member_list_history GROUP BY member_identifier, memberlist_sha)
SELECT member_identifier, memberlist_sha, valid_from,
       (SELECT min(w.valid_from) FROM v w
         WHERE w.member_identifier = v.member_identifier AND w.valid_from > v.valid_from) AS valid_to,
       n_rows
  FROM v
