-- Per province and fault month: landed tickets, those landing more than 30 days after their fault day, longest delay.
WITH d AS (
  SELECT province, strftime(fault_time, '%Y-%m') AS month,
         date_diff('day', fault_time, DATE '1970-01-01' + CAST(epoch_us(received_at) // 86400000000 AS INTEGER)) AS delay
  FROM raw_tickets WHERE province IS NOT NULL AND fault_time IS NOT NULL)
SELECT province, month, count(*) AS tickets, count(*) FILTER (WHERE delay > 30) AS late_tickets,
       CAST(max(delay) AS INTEGER) AS max_delay_days
FROM d GROUP BY province, month
