-- The latest stored version of each member, with its number of versions.
SELECT memberlist_sha, member_identifier, first_name, last_name, inactive, location, type, role_id, work_role, department, time_approver, exp_approver, utilization, report_card, mobile, last_login, reports_to, member_recid, authentication_type, doj, title, country, insert_date, n_versions
  FROM (SELECT *, row_number() OVER (PARTITION BY member_identifier
                                     ORDER BY insert_date DESC, memberlist_sha DESC, member_identifier DESC NULLS LAST, first_name DESC NULLS LAST, last_name DESC NULLS LAST, inactive DESC NULLS LAST, location DESC NULLS LAST, type DESC NULLS LAST, role_id DESC NULLS LAST, work_role DESC NULLS LAST, department DESC NULLS LAST, time_approver DESC NULLS LAST, exp_approver DESC NULLS LAST, utilization DESC NULLS LAST, report_card DESC NULLS LAST, mobile DESC NULLS LAST, last_login DESC NULLS LAST, reports_to DESC NULLS LAST, member_recid DESC NULLS LAST, authentication_type DESC NULLS LAST, doj DESC NULLS LAST, title DESC NULLS LAST, country DESC NULLS LAST) AS rn,
               count(DISTINCT memberlist_sha) OVER (PARTITION BY member_identifier) AS n_versions
          FROM member_list_history) h
 WHERE rn = 1
