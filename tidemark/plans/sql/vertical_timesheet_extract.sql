-- The Bank vertical's table, ordered by member name (NULLs first), the other columns breaking ties.
SELECT member_name, date, company_name, summary, notes, vertical, admin_charge_code, hours, dashboard_name, worktype, workrole, chargetotype, cert_date FROM timesheet_entries WHERE vertical = 'Bank'
 ORDER BY member_name ASC NULLS FIRST, date ASC NULLS FIRST, company_name ASC NULLS FIRST, summary ASC NULLS FIRST, notes ASC NULLS FIRST, vertical ASC NULLS FIRST, admin_charge_code ASC NULLS FIRST, hours ASC NULLS FIRST, dashboard_name ASC NULLS FIRST, worktype ASC NULLS FIRST, workrole ASC NULLS FIRST, chargetotype ASC NULLS FIRST, cert_date ASC NULLS FIRST
