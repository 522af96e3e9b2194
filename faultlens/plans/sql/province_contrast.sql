-- The four province measures side by side.
WITH sites AS (
  SELECT province, city, detail, user_id, acs_way, fault_type, fault, count(*) AS num
  FROM source_data GROUP BY province, city, detail, user_id, acs_way, fault_type, fault
), stats AS (
  SELECT province, city, acs_way, fault, count(*) AS fault_address_num,
         count(*) FILTER (WHERE num > 1) AS again_address_num, sum(num) AS fault_num,
         sum(CASE WHEN num > 1 THEN num - 1 ELSE 0 END) AS again_num
  FROM sites GROUP BY province, city, acs_way, fault)
SELECT province, CAST(sum(fault_address_num) AS BIGINT) AS fault_address_num,
       CAST(sum(again_address_num) AS BIGINT) AS again_address_num,
       CAST(sum(fault_num) AS BIGINT) AS fault_num, CAST(sum(again_num) AS BIGINT) AS again_num
FROM stats GROUP BY province
