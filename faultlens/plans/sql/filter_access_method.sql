-- Raw tickets whose access method is present and names no fault.
SELECT * FROM raw_tickets WHERE acs_way IS NOT NULL AND position('故障' IN acs_way) = 0
