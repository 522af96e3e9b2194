-- Tickets per fault type, most first.
WITH sites AS (
  SELECT province, city, detail, user_id, acs_way, fault_type, fault, count(*) AS num
  FROM source_data GROUP BY province, city, detail, user_id, acs_way, fault_type, fault)
SELECT fault_type, sum, row_number() OVER (ORDER BY sum DESC, fault_type) AS id
FROM (SELECT fault_type, CAST(sum(num) AS BIGINT) AS sum FROM sites GROUP BY fault_type)
