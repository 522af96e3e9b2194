-- Tickets per province, city, access method and fault.
WITH sites AS (
  SELECT province, city, detail, user_id, acs_way, fault_type, fault, count(*) AS num
  FROM source_data GROUP BY province, city, detail, user_id, acs_way, fault_type, fault)
SELECT province, city, acs_way, fault, CAST(sum(num) AS BIGINT) AS fault_num
FROM sites GROUP BY province, city, acs_way, fault
