-- History members absent from the current list, from their latest stored row.
SELECT member_identifier, member_recid, insert_date AS last_insert_date
  FROM (SELECT *, row_number() OVER (PARTITION BY member_identifier
                                     ORDER BY insert_date DESC, memberlist_sha DESC, member_recid DESC) AS rn
          FROM member_list_history) h
 WHERE rn = 1
   AND member_identifier NOT IN (SELECT member_identifier FROM member_list WHERE member_identifier IS NOT NULL)
