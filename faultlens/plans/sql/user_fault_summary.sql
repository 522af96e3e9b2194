-- Per customer: tickets, sites, repeat tickets, first and last fault day.
WITH sites AS (
  SELECT province, city, detail, user_id, acs_way, fault_type, fault, count(*) AS num
  FROM source_data GROUP BY province, city, detail, user_id, acs_way, fault_type, fault)
SELECT s.user_id, s.tickets, s.sites, s.repeat_tickets, d.first_fault, d.last_fault
FROM (SELECT user_id, CAST(sum(num) AS BIGINT) AS tickets, count(*) AS sites,
             CAST(sum(CASE WHEN num > 1 THEN num - 1 ELSE 0 END) AS BIGINT) AS repeat_tickets
      FROM sites GROUP BY user_id) s
JOIN (SELECT user_id, min(fault_time) AS first_fault, max(fault_time) AS last_fault
      FROM source_data GROUP BY user_id) d
  ON s.user_id IS NOT DISTINCT FROM d.user_id
