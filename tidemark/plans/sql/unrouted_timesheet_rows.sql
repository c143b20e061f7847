-- Entries the refresh drops, with the reason.
SELECT time_entry_id, loaded_at, vertical,
       CASE WHEN vertical IS NULL THEN 'null_vertical' ELSE 'unlisted_vertical' END AS reason
  FROM timesheet_entries
 WHERE vertical IS NULL OR vertical NOT IN ('APAC Continuous Compliance', 'US Tech/BPO/Payments/Retail', 'APAC Bank/Payments/BPO/Tech/Retail', 'Bank', 'SOC-ISO', 'HITRUST', 'Pro Services', 'US CSP')
