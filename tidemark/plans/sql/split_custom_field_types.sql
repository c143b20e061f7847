-- billing_ref split by JSON type: integers and strings.
SELECT time_entry_id, loaded_at,
       CASE WHEN json_valid(custom_fields) AND json_type(custom_fields) = 'OBJECT'
                 AND json_type(custom_fields, '$.billing_ref') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(json_extract(custom_fields, '$.billing_ref') AS BIGINT) END AS billing_ref_int,
       CASE WHEN json_valid(custom_fields) AND json_type(custom_fields) = 'OBJECT'
                 AND json_type(custom_fields, '$.billing_ref') = 'VARCHAR'
            THEN json_extract_string(custom_fields, '$.billing_ref') END AS billing_ref_string
  FROM timesheet_entries
