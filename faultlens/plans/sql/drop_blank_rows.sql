-- Raw tickets in which at least one ticket column is present.
SELECT * FROM raw_tickets
WHERE NOT (fault_id IS NULL AND province IS NULL AND city IS NULL AND user_id IS NULL
       AND user_number IS NULL AND fault_time IS NULL AND value1 IS NULL AND value2 IS NULL
       AND value3 IS NULL AND mood IS NULL AND service IS NULL AND service_detail IS NULL
       AND fault IS NULL AND fault_type IS NULL AND acs_way IS NULL AND detail IS NULL)
