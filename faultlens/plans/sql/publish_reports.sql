-- Rows written to each of the twelve report tables from the cleansed batch.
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
), clean AS (
  SELECT * FROM filled
  WHERE position('故障' IN acs_way) = 0
  AND length(province) <= 2 AND length(city) <= 10 AND length(fault_type) <= 4
), sites AS (
  SELECT province, city, detail, user_id, acs_way, fault_type, fault, count(*) AS num
  FROM clean GROUP BY province, city, detail, user_id, acs_way, fault_type, fault
), stats AS (
  SELECT DISTINCT province, city, acs_way, fault FROM sites
), report_counts AS (
  SELECT 1 AS pos, 'city_sum' AS table_name, (SELECT count(*) FROM (SELECT DISTINCT province, city FROM stats)) AS row_count
  UNION ALL SELECT 2, 'address_sum', (SELECT count(*) FROM (SELECT DISTINCT province, city FROM stats))
  UNION ALL SELECT 3, 'fault', (SELECT least(5, count(DISTINCT fault)) FROM sites)
  UNION ALL SELECT 4, 'fault_type', (SELECT count(DISTINCT fault_type) FROM sites)
  UNION ALL SELECT 5, 'acs_way', (SELECT least(4, count(DISTINCT acs_way)) FROM stats)
  UNION ALL SELECT 6, 'fault_address_contrast', (SELECT count(DISTINCT province) FROM stats)
  UNION ALL SELECT 7, 'again_address_contrast', (SELECT count(DISTINCT province) FROM stats)
  UNION ALL SELECT 8, 'fault_num_contrast', (SELECT count(DISTINCT province) FROM stats)
  UNION ALL SELECT 9, 'again_num_contrast', (SELECT count(DISTINCT province) FROM stats)
  UNION ALL SELECT 10, 'portrait', (SELECT count(*) FROM clean WHERE mood <> '无')
  UNION ALL SELECT 11, 'risk', (SELECT 1 + count(DISTINCT num) FROM sites WHERE num <= 3)
  UNION ALL SELECT 12, 'stream', (SELECT count(*) FROM (SELECT DISTINCT province, strftime(fault_time, '%Y-%m') FROM clean WHERE fault_time >= DATE '2016-01-01'))
)
SELECT table_name, CAST(row_count AS BIGINT) AS row_count FROM report_counts
