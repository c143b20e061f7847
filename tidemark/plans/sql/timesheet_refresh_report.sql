-- Rows routed to each configured table, and one row counting the dropped entries.
SELECT r.target_table, r.route_vertical AS vertical, count(t.vertical) AS n_rows, CAST(NULL AS VARCHAR) AS error
  FROM (VALUES ('APAC Continuous Compliance', 'apac_continuous_compliance_timesheet'), ('US Tech/BPO/Payments/Retail', 'us_tech_bpo_payments_retail_timesheet'), ('APAC Bank/Payments/BPO/Tech/Retail', 'apac_bank_payments_bpo_tech_retail_timesheet'), ('Bank', 'bank_timesheet'), ('SOC-ISO', 'soc_iso_timesheet'), ('HITRUST', 'hittrust_timesheet'), ('Pro Services', 'pro_services_timesheet'), ('US CSP', 'us_csp_timesheet')) AS r(route_vertical, target_table) LEFT JOIN timesheet_entries t ON t.vertical = r.route_vertical
 GROUP BY r.target_table, r.route_vertical
UNION ALL
SELECT NULL, NULL, count(*), NULL FROM timesheet_entries
 WHERE vertical IS NULL OR vertical NOT IN ('APAC Continuous Compliance', 'US Tech/BPO/Payments/Retail', 'APAC Bank/Payments/BPO/Tech/Retail', 'Bank', 'SOC-ISO', 'HITRUST', 'Pro Services', 'US CSP')
