-- Address splits whose county is present and contains no false-county term.
WITH m AS (
  SELECT fault_id, detail,
    regexp_extract(detail, '^([ \t\n\x0B\f\r]+|县|市|区)?([^\n\r\x{85}\x{2028}\x{2029}]{1,5}?(县|区|市))?([^\n\r\x{85}\x{2028}\x{2029}]{1,6}?(乡|镇|街道办|街道|办事处|地区))?([^\n\r\x{85}\x{2028}\x{2029}]+)',
                   ['g1', 'county', 'g3', 'town', 'g5', 'street']) AS g
  FROM source_data
), seg AS (
SELECT fault_id, detail,
  CASE WHEN length(nullif(g.county, '')) >= 5 THEN substr(g.county, 3) ELSE nullif(g.county, '') END AS county,
  nullif(g.town, '') AS town, nullif(g.street, '') AS street
FROM m
)
SELECT * FROM seg
WHERE county IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM county_terms t WHERE position(t.term IN seg.county) > 0)
