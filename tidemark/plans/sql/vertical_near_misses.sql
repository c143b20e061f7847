-- Vertical spellings equal to a route value after trimming and ignoring case.
SELECT t.vertical AS raw_vertical, r.route_vertical, r.target_table, count(*) AS n_rows
  FROM timesheet_entries t
  JOIN (VALUES ('APAC Continuous Compliance', 'apac_continuous_compliance_timesheet'), ('US Tech/BPO/Payments/Retail', 'us_tech_bpo_payments_retail_timesheet'), ('APAC Bank/Payments/BPO/Tech/Retail', 'apac_bank_payments_bpo_tech_retail_timesheet'), ('Bank', 'bank_timesheet'), ('SOC-ISO', 'soc_iso_timesheet'), ('HITRUST', 'hittrust_timesheet'), ('Pro Services', 'pro_services_timesheet'), ('US CSP', 'us_csp_timesheet')) AS r(route_vertical, target_table) ON upper(regexp_replace(t.vertical, '^\s+|\s+$', '', 'g')) = upper(r.route_vertical)
 WHERE t.vertical <> r.route_vertical
 GROUP BY t.vertical, r.route_vertical, r.target_table
