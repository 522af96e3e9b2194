-- Valid export lines parsed into tickets, one row per fault_id by the raw dedup rule.
WITH fq AS (
  SELECT line_id, export_file, line_no, line, string_split(line, chr(9)) AS p,
         len(string_split(regexp_replace(line, '\t+$', ''), chr(9))) AS n
  FROM ticket_lines
), r AS (
  SELECT line_id, export_file, line_no, line,
    CASE
      WHEN n < 9 OR n > 16 THEN 'field_count'
      WHEN NOT coalesce(regexp_full_match(p[6], '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND p[6] NOT LIKE '0000-%'
                        AND try_cast(p[6] AS DATE) IS NOT NULL, false) THEN 'bad_date'
      WHEN NOT coalesce(regexp_full_match(p[7], '[+-]?[0-9]+') AND try_cast(p[7] AS INTEGER) IS NOT NULL
                    AND regexp_full_match(p[8], '[+-]?[0-9]+') AND try_cast(p[8] AS INTEGER) IS NOT NULL
                    AND regexp_full_match(p[9], '[+-]?[0-9]+') AND try_cast(p[9] AS INTEGER) IS NOT NULL, false)
        THEN 'bad_int'
    END AS reason
  FROM fq
), rejected AS (SELECT line_id FROM r WHERE reason IS NOT NULL
), f AS (SELECT line_id, string_split(line, chr(9)) AS p FROM ticket_lines
  WHERE line_id NOT IN (SELECT line_id FROM rejected)
), parsed AS (
SELECT line_id,
  nullif(regexp_replace(replace(p[3], '''', ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS fault_id,
  nullif(regexp_replace(p[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS province,
  nullif(regexp_replace(p[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS city,
  nullif(regexp_replace(p[4], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS user_id,
  nullif(regexp_replace(p[5], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS user_number,
  CASE WHEN regexp_full_match(p[6], '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND p[6] NOT LIKE '0000-%'
       THEN try_cast(p[6] AS DATE) END AS fault_time,
  CASE WHEN regexp_full_match(p[7], '[+-]?[0-9]+') THEN try_cast(p[7] AS INTEGER) END AS value1,
  CASE WHEN regexp_full_match(p[8], '[+-]?[0-9]+') THEN try_cast(p[8] AS INTEGER) END AS value2,
  CASE WHEN regexp_full_match(p[9], '[+-]?[0-9]+') THEN try_cast(p[9] AS INTEGER) END AS value3,
  nullif(regexp_replace(p[10], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS mood,
  nullif(regexp_replace(p[11], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS service,
  nullif(regexp_replace(p[12], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS service_detail,
  nullif(regexp_replace(p[13], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS fault,
  nullif(regexp_replace(p[14], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS fault_type,
  nullif(regexp_replace(p[15], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS acs_way,
  nullif(regexp_replace(p[16], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS detail
FROM f
)
SELECT fault_id, province, city, user_id, user_number, fault_time, value1, value2, value3, mood,
       service, service_detail, fault, fault_type, acs_way, detail
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY fault_id
    ORDER BY (province IS NULL OR city IS NULL OR user_id IS NULL OR fault_time IS NULL),
             fault_time ASC NULLS LAST, province ASC NULLS LAST, city ASC NULLS LAST,
             user_id ASC NULLS LAST, user_number ASC NULLS LAST, value1 ASC NULLS LAST,
             value2 ASC NULLS LAST, value3 ASC NULLS LAST, mood ASC NULLS LAST,
             service ASC NULLS LAST, service_detail ASC NULLS LAST, fault ASC NULLS LAST,
             fault_type ASC NULLS LAST, acs_way ASC NULLS LAST, detail ASC NULLS LAST) AS rn
  FROM parsed)
WHERE rn = 1
