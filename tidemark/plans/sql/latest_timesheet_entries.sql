-- The latest loaded version of each entry, with its number of distinct rows.
WITH d AS (SELECT time_entry_id, count(*) AS n_versions FROM (SELECT DISTINCT * FROM timesheet_entries) x GROUP BY time_entry_id)
SELECT t.time_entry_id, t.date, t.gcoe, t.notes, t.cert_date, t.member_identifier, t.vertical, t.company_identifier, t.subtype, t.dashboard_status, t.ticket_status, t.member_id, t.summary, t.hours, t.dashboard_name, t.target_cert_date, t.workrole, t.worktype, t.ticket_id, t.member_name, t.site_name, t.chargetotype, t.company_name, t.site_id, t.admin_charge_code, t.board, t.custom_fields, t.loaded_at, d.n_versions
  FROM (SELECT *, row_number() OVER (PARTITION BY time_entry_id ORDER BY loaded_at DESC, date DESC NULLS LAST, gcoe DESC NULLS LAST, notes DESC NULLS LAST, cert_date DESC NULLS LAST, member_identifier DESC NULLS LAST, vertical DESC NULLS LAST, company_identifier DESC NULLS LAST, subtype DESC NULLS LAST, dashboard_status DESC NULLS LAST, ticket_status DESC NULLS LAST, member_id DESC NULLS LAST, summary DESC NULLS LAST, hours DESC NULLS LAST, dashboard_name DESC NULLS LAST, target_cert_date DESC NULLS LAST, workrole DESC NULLS LAST, worktype DESC NULLS LAST, ticket_id DESC NULLS LAST, member_name DESC NULLS LAST, site_name DESC NULLS LAST, chargetotype DESC NULLS LAST, company_name DESC NULLS LAST, site_id DESC NULLS LAST, admin_charge_code DESC NULLS LAST, board DESC NULLS LAST, custom_fields DESC NULLS LAST) AS rn
          FROM timesheet_entries) t
  JOIN d ON t.time_entry_id = d.time_entry_id
 WHERE rn = 1
