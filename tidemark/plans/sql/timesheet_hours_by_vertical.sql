WITH routes(vertical, target_table) AS (VALUES ('APAC Continuous Compliance', 'apac_continuous_compliance_timesheet'), ('US Tech/BPO/Payments/Retail', 'us_tech_bpo_payments_retail_timesheet'), ('APAC Bank/Payments/BPO/Tech/Retail', 'apac_bank_payments_bpo_tech_retail_timesheet'), ('Bank', 'bank_timesheet'), ('SOC-ISO', 'soc_iso_timesheet'), ('HITRUST', 'hittrust_timesheet'), ('Pro Services', 'pro_services_timesheet'), ('US CSP', 'us_csp_timesheet')),
latest AS (
    SELECT * FROM timesheet_entries QUALIFY row_number() OVER (PARTITION BY time_entry_id
        ORDER BY loaded_at DESC NULLS LAST, vertical DESC NULLS LAST, date DESC NULLS LAST, member_id DESC NULLS LAST, hours DESC NULLS LAST) = 1),
read AS (SELECT target_table, date, member_id, CASE WHEN regexp_full_match(trim(hours, ' '), '[0-9]{1,9}(\.[0-9]{1,4})?') THEN CAST(trim(hours, ' ') AS DECIMAL(38, 4)) END AS h FROM latest JOIN routes USING (vertical))
SELECT target_table, CAST(date_trunc('month', date) AS DATE) AS month, count(*) AS n_entries, count(DISTINCT member_id) AS n_members,
    coalesce(sum(h), 0) AS total_hours, count(*) - count(h) AS n_unread
FROM read GROUP BY 1, 2
