-- Rows left after each cleansing step.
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
), nonblank AS (
  SELECT * FROM staged
  WHERE NOT (fault_id IS NULL AND province IS NULL AND city IS NULL AND user_id IS NULL
         AND user_number IS NULL AND fault_time IS NULL AND value1 IS NULL AND value2 IS NULL
         AND value3 IS NULL AND mood IS NULL AND service IS NULL AND service_detail IS NULL
         AND fault IS NULL AND fault_type IS NULL AND acs_way IS NULL AND detail IS NULL)
), present AS (
  SELECT * FROM nonblank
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
)
, accessed AS (
  SELECT * FROM filled WHERE position('故障' IN acs_way) = 0
)
SELECT CAST(step_no AS INTEGER) AS step_no, step, CAST(rows_left AS BIGINT) AS rows_left FROM (
  SELECT 1 AS step_no, 'input' AS step, (SELECT count(*) FROM raw_tickets) AS rows_left
  UNION ALL SELECT 2, 'drop_blank_rows', (SELECT count(*) FROM nonblank)
  UNION ALL SELECT 3, 'require_fields', (SELECT count(*) FROM present)
  UNION ALL SELECT 4, 'dedup_tickets', (SELECT count(*) FROM survivors)
  UNION ALL SELECT 5, 'fill_defaults', (SELECT count(*) FROM filled)
  UNION ALL SELECT 6, 'drop_incomplete_rows', (SELECT count(*) FROM filled)
  UNION ALL SELECT 7, 'filter_access_method', (SELECT count(*) FROM accessed)
  UNION ALL SELECT 8, 'filter_field_lengths',
    (SELECT count(*) FROM accessed WHERE length(province) <= 2 AND length(city) <= 10 AND length(fault_type) <= 4)
)
