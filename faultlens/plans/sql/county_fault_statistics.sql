-- Fault measures per county, over tickets whose county is not a false-county term.
WITH m AS (
  SELECT *,
    regexp_extract(detail, '^([ \t\n\x0B\f\r]+|县|市|区)?([^\n\r\x{85}\x{2028}\x{2029}]{1,5}?(县|区|市))?([^\n\r\x{85}\x{2028}\x{2029}]{1,6}?(乡|镇|街道办|街道|办事处|地区))?([^\n\r\x{85}\x{2028}\x{2029}]+)',
                   ['g1', 'county', 'g3', 'town', 'g5', 'street']) AS g
  FROM source_data
), seg AS (
SELECT province, city, detail, user_id, acs_way, fault_type, fault,
  CASE WHEN length(nullif(g.county, '')) >= 5 THEN substr(g.county, 3) ELSE nullif(g.county, '') END AS county,
  nullif(g.town, '') AS town, nullif(g.street, '') AS street
FROM m
), kept AS (
  SELECT * FROM seg
  WHERE county IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM county_terms t WHERE position(t.term IN seg.county) > 0)
), sites AS (
  SELECT province, city, county, detail, user_id, acs_way, fault_type, fault, count(*) AS num
  FROM kept GROUP BY ALL)
SELECT province, city, county, acs_way, fault, count(*) AS fault_address_num,
       count(*) FILTER (WHERE num > 1) AS again_address_num, CAST(sum(num) AS BIGINT) AS fault_num,
       CAST(sum(CASE WHEN num > 1 THEN num - 1 ELSE 0 END) AS BIGINT) AS again_num
FROM sites GROUP BY province, city, county, acs_way, fault
