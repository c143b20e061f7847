-- The 26 declared timesheet columns, in declared order.
SELECT date, gcoe, notes, cert_date, member_identifier, vertical, company_identifier, time_entry_id, subtype, dashboard_status, ticket_status, member_id, summary, hours, dashboard_name, target_cert_date, workrole, worktype, ticket_id, member_name, site_name, chargetotype, company_name, site_id, admin_charge_code, board FROM timesheet_entries
