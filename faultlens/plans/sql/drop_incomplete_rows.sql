-- Raw tickets without a null in any column.
SELECT * FROM raw_tickets
WHERE fault_id IS NOT NULL AND province IS NOT NULL AND city IS NOT NULL AND user_id IS NOT NULL
  AND user_number IS NOT NULL AND fault_time IS NOT NULL AND value1 IS NOT NULL
  AND value2 IS NOT NULL AND value3 IS NOT NULL AND mood IS NOT NULL AND service IS NOT NULL
  AND service_detail IS NOT NULL AND fault IS NOT NULL AND fault_type IS NOT NULL
  AND acs_way IS NOT NULL AND detail IS NOT NULL AND received_at IS NOT NULL
