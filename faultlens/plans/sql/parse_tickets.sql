-- Every export line as a typed ticket; fields that do not parse are null.
WITH f AS (SELECT line_id, string_split(line, chr(9)) AS p FROM ticket_lines)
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
