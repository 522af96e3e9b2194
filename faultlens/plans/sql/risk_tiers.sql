-- Sites per repeat-risk tier, built as four separate counts stacked together.
WITH sites AS (
  SELECT province, city, detail, user_id, acs_way, fault_type, fault, count(*) AS num
  FROM source_data GROUP BY province, city, detail, user_id, acs_way, fault_type, fault
), tiers AS (
  SELECT '普通用户' AS type, count(*) AS count FROM sites WHERE num = 1 HAVING count(*) > 0
  UNION ALL SELECT '低危用户', count(*) FROM sites WHERE num = 2 HAVING count(*) > 0
  UNION ALL SELECT '中危用户', count(*) FROM sites WHERE num = 3 HAVING count(*) > 0
  UNION ALL SELECT '高危用户', nullif(count(*), 0) FROM sites WHERE num > 3)
SELECT type, count, row_number() OVER (ORDER BY count ASC NULLS FIRST, type) AS id FROM tiers
