-- The five faults with the most tickets.
WITH sites AS (
  SELECT province, city, detail, user_id, acs_way, fault_type, fault, count(*) AS num
  FROM source_data GROUP BY province, city, detail, user_id, acs_way, fault_type, fault)
SELECT fault, sum, id FROM (
  SELECT fault, sum, row_number() OVER (ORDER BY sum DESC, fault) AS id
  FROM (SELECT fault, CAST(sum(num) AS BIGINT) AS sum FROM sites GROUP BY fault))
WHERE id <= 5
