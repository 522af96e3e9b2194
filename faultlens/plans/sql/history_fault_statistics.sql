-- Fault statistics over published tickets plus the batch, each ticket once (stamp added by the job).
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
    nullif(regexp_replace(detail, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS detail
  FROM raw_tickets
), present AS (
  SELECT * FROM staged
  WHERE fault_id IS NOT NULL AND province IS NOT NULL AND city IS NOT NULL
    AND user_id IS NOT NULL AND fault_time IS NOT NULL
), survivors AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY fault_id
      ORDER BY fault_time, province, city, user_id, user_number ASC NULLS LAST,
               value1 ASC NULLS LAST, value2 ASC NULLS LAST, value3 ASC NULLS LAST,
               mood ASC NULLS LAST, service ASC NULLS LAST, service_detail ASC NULLS LAST,
               fault ASC NULLS LAST, fault_type ASC NULLS LAST, acs_way ASC NULLS LAST,
               detail ASC NULLS LAST) AS rn
    FROM present)
  WHERE rn = 1
), filled AS (
  SELECT fault_id, province, city, user_id, coalesce(user_number, '未预留电话') AS user_number,
         fault_time, coalesce(value1, 0) AS value1, coalesce(value2, 0) AS value2,
         coalesce(value3, 0) AS value3, coalesce(mood, '无') AS mood,
         coalesce(service, '未标注') AS service, coalesce(service_detail, '未标注') AS service_detail,
         coalesce(fault, '未知错误') AS fault, coalesce(fault_type, '未知类型') AS fault_type,
         coalesce(acs_way, '未知接入方式') AS acs_way, coalesce(detail, '未知地址') AS detail
  FROM survivors
), batch AS (
  SELECT * FROM filled
  WHERE position('故障' IN acs_way) = 0
  AND length(province) <= 2 AND length(city) <= 10 AND length(fault_type) <= 4
), candidates AS (
  SELECT *, 0 AS origin FROM batch
  UNION ALL
  SELECT fault_id, province, city, user_id, user_number, fault_time, value1, value2, value3, mood,
         service, service_detail, fault, fault_type, acs_way, detail, 1 AS origin FROM source_data
), merged AS (
  SELECT fault_id, province, city, user_id, user_number, fault_time, value1, value2, value3, mood,
         service, service_detail, fault, fault_type, acs_way, detail
  FROM (SELECT *, row_number() OVER (
          PARTITION BY fault_id
          ORDER BY origin, fault_time, province, city, user_id, user_number, value1, value2, value3,
                   mood, service, service_detail, fault, fault_type, acs_way, detail) AS rn
        FROM candidates)
  WHERE rn = 1
), sites AS (
  SELECT province, city, detail, user_id, acs_way, fault_type, fault, count(*) AS num
  FROM merged GROUP BY province, city, detail, user_id, acs_way, fault_type, fault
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
