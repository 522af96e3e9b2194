-- Sites with repeat faults per province, largest first.
WITH sites AS (
  SELECT province, city, detail, user_id, acs_way, fault_type, fault, count(*) AS num
  FROM source_data GROUP BY province, city, detail, user_id, acs_way, fault_type, fault
), stats AS (
  SELECT province, city, acs_way, fault, count(*) AS fault_address_num,
         count(*) FILTER (WHERE num > 1) AS again_address_num, sum(num) AS fault_num,
         sum(CASE WHEN num > 1 THEN num - 1 ELSE 0 END) AS again_num
  FROM sites GROUP BY province, city, acs_way, fault)
SELECT province, sum, row_number() OVER (ORDER BY sum DESC, province) AS id
FROM (SELECT province, CAST(sum(again_address_num) AS BIGINT) AS sum FROM stats GROUP BY province)
