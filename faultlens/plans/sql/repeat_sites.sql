-- Sites with repeat faults and their repeats.
WITH sites AS (
  SELECT province, city, detail, user_id, acs_way, fault_type, fault, count(*) AS num
  FROM source_data GROUP BY province, city, detail, user_id, acs_way, fault_type, fault)
SELECT province, city, detail, user_id, acs_way, fault_type, fault, num, num - 1 AS repeats
FROM sites WHERE num > 1
