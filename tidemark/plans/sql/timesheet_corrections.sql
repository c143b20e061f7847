-- Entries loaded again with different hours: first and latest hours by load time.
WITH r AS (SELECT time_entry_id, loaded_at, hours,
                  row_number() OVER (PARTITION BY time_entry_id ORDER BY loaded_at ASC, hours ASC NULLS FIRST) AS up,
                  row_number() OVER (PARTITION BY time_entry_id ORDER BY loaded_at DESC, hours DESC NULLS LAST) AS down,
                  count(DISTINCT coalesce(hours, chr(0) || 'null')) OVER (PARTITION BY time_entry_id) AS n_hours_values
             FROM timesheet_entries)
SELECT f.time_entry_id, f.n_hours_values, f.hours AS first_hours, f.loaded_at AS first_loaded_at,
       l.hours AS latest_hours, l.loaded_at AS latest_loaded_at
  FROM r f JOIN r l ON f.time_entry_id = l.time_entry_id AND f.up = 1 AND l.down = 1
 WHERE f.n_hours_values >= 2
