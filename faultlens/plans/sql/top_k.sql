-- The 100 sites with the most tickets.
WITH sites AS (
  SELECT province, city, detail, user_id, acs_way, fault_type, fault, count(*) AS num
  FROM source_data GROUP BY province, city, detail, user_id, acs_way, fault_type, fault)
SELECT * FROM (
  SELECT province, city, detail, user_id, acs_way, fault_type, fault, num,
         row_number() OVER (ORDER BY num DESC, province, city, detail, user_id, acs_way, fault_type, fault) AS rank
  FROM sites)
WHERE rank <= 100
