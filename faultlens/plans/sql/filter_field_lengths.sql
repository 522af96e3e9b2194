-- Raw tickets with short enough province, city and fault type.
SELECT * FROM raw_tickets
WHERE length(province) <= 2 AND length(city) <= 10 AND length(fault_type) <= 4
