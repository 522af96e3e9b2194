-- Site counts with repeat-site counts attached (null where a group has none).
WITH sites AS (
  SELECT province, city, detail, user_id, acs_way, fault_type, fault, count(*) AS num
  FROM source_data GROUP BY province, city, detail, user_id, acs_way, fault_type, fault)
SELECT a.province, a.city, a.acs_way, a.fault, a.fault_address_num, b.again_address_num
FROM (SELECT province, city, acs_way, fault, count(*) AS fault_address_num
      FROM sites GROUP BY province, city, acs_way, fault) a
LEFT JOIN (SELECT province, city, acs_way, fault, count(*) AS again_address_num
           FROM sites WHERE num > 1 GROUP BY province, city, acs_way, fault) b
  ON a.province = b.province AND a.city = b.city AND a.acs_way = b.acs_way AND a.fault = b.fault
