-- One raw ticket per fault_id: complete rows first, earliest day, then smaller values in table order.
SELECT fault_id, province, city, user_id, user_number, fault_time, value1, value2, value3, mood,
       service, service_detail, fault, fault_type, acs_way, detail, received_at
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY fault_id
    ORDER BY (province IS NULL OR city IS NULL OR user_id IS NULL OR fault_time IS NULL),
             fault_time ASC NULLS LAST, province ASC NULLS LAST, city ASC NULLS LAST,
             user_id ASC NULLS LAST, user_number ASC NULLS LAST, value1 ASC NULLS LAST,
             value2 ASC NULLS LAST, value3 ASC NULLS LAST, mood ASC NULLS LAST,
             service ASC NULLS LAST, service_detail ASC NULLS LAST, fault ASC NULLS LAST,
             fault_type ASC NULLS LAST, acs_way ASC NULLS LAST, detail ASC NULLS LAST,
             received_at ASC NULLS LAST) AS rn
  FROM raw_tickets)
WHERE rn = 1
