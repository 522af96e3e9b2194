-- Fourth first-arrival ticket of every fault site, in order of received_at then fault_id.
WITH staged AS (
  SELECT
    nullif(regexp_replace(fault_id, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS fault_id,
    nullif(regexp_replace(province, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS province,
    nullif(regexp_replace(city, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS city,
    nullif(regexp_replace(user_id, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS user_id,
    nullif(regexp_replace(user_number, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS user_number,
    fault_time, value1, value2, value3,
    nullif(regexp_replace(mood, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS mood,
    nullif(regexp_replace(service, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS service,
    nullif(regexp_replace(service_detail, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS service_detail,
    nullif(regexp_replace(fault, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS fault,
    nullif(regexp_replace(fault_type, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS fault_type,
    nullif(regexp_replace(acs_way, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS acs_way,
    nullif(regexp_replace(detail, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS detail,
    received_at
  FROM raw_tickets
), filled AS (
  SELECT fault_id, province, city, user_id, coalesce(user_number, '未预留电话') AS user_number,
         fault_time, coalesce(value1, 0) AS value1, coalesce(value2, 0) AS value2,
         coalesce(value3, 0) AS value3, coalesce(mood, '无') AS mood,
         coalesce(service, '未标注') AS service, coalesce(service_detail, '未标注') AS service_detail,
         coalesce(fault, '未知错误') AS fault, coalesce(fault_type, '未知类型') AS fault_type,
         coalesce(acs_way, '未知接入方式') AS acs_way, coalesce(detail, '未知地址') AS detail, received_at
  FROM staged
  WHERE fault_id IS NOT NULL AND province IS NOT NULL AND city IS NOT NULL
    AND user_id IS NOT NULL AND fault_time IS NOT NULL
), valid AS (
  SELECT * FROM filled
  WHERE position('故障' IN acs_way) = 0
    AND length(province) <= 2 AND length(city) <= 10 AND length(fault_type) <= 4
), firsts AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY fault_id
      ORDER BY received_at, province, city, user_id, user_number, fault_time, value1, value2, value3,
               mood, service, service_detail, fault, fault_type, acs_way, detail) AS rn
    FROM valid)
  WHERE rn = 1
), ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY province, city, detail, user_id, acs_way, fault_type, fault
    ORDER BY received_at, fault_id) AS pos
  FROM firsts)
SELECT province, city, detail, user_id, acs_way, fault_type, fault, fault_id, received_at AS alert_at
FROM ranked WHERE pos = 4
