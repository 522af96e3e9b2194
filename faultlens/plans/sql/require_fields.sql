-- Raw tickets with every required field present.
SELECT * FROM raw_tickets
WHERE fault_id IS NOT NULL AND province IS NOT NULL AND city IS NOT NULL
  AND user_id IS NOT NULL AND fault_time IS NOT NULL
