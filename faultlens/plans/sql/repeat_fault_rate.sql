-- Per province, city and month: tickets, repeat tickets (all but each site's first) and their share.
WITH ranked AS (
  SELECT province, city, strftime(fault_time, '%Y-%m') AS month,
         row_number() OVER (PARTITION BY province, city, detail, user_id, acs_way, fault_type, fault
                            ORDER BY fault_time) AS pos
  FROM source_data)
SELECT province, city, month, count(*) AS tickets, count(*) FILTER (WHERE pos > 1) AS repeat_tickets,
       round(CAST(count(*) FILTER (WHERE pos > 1) AS DOUBLE) / count(*), 6) AS repeat_rate
FROM ranked GROUP BY province, city, month
