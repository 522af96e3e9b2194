-- Fault statistics per group, numbered by group (the load stamp is added by the job).
WITH sites AS (
  SELECT province, city, detail, user_id, acs_way, fault_type, fault, count(*) AS num
  FROM source_data GROUP BY province, city, detail, user_id, acs_way, fault_type, fault
), a AS (
  SELECT province, city, acs_way, fault, count(*) AS n FROM sites
  WHERE province IS NOT NULL AND city IS NOT NULL AND acs_way IS NOT NULL AND fault IS NOT NULL
  GROUP BY province, city, acs_way, fault
), b AS (
  SELECT province, city, acs_way, fault, count(*) AS n FROM sites WHERE num > 1 GROUP BY province, city, acs_way, fault
), c AS (
  SELECT province, city, acs_way, fault, CAST(sum(num) AS BIGINT) AS n FROM sites GROUP BY province, city, acs_way, fault
), d AS (
  SELECT province, city, acs_way, fault, CAST(sum(num - 1) AS BIGINT) AS n FROM sites WHERE num > 1 GROUP BY province, city, acs_way, fault
)
SELECT a.province, a.city, a.acs_way, a.fault, a.n AS fault_address_num,
       coalesce(b.n, 0) AS again_address_num, c.n AS fault_num, coalesce(d.n, 0) AS again_num,
       row_number() OVER (ORDER BY a.province, a.city, a.acs_way, a.fault) AS statistics_id
FROM a
LEFT JOIN b ON a.province = b.province AND a.city = b.city AND a.acs_way = b.acs_way AND a.fault = b.fault
JOIN c ON a.province = c.province AND a.city = c.city AND a.acs_way = c.acs_way AND a.fault = c.fault
LEFT JOIN d ON a.province = d.province AND a.city = d.city AND a.acs_way = d.acs_way AND a.fault = d.fault
