-- Per export file: lines received, valid, and rejected by each rule.
WITH f AS (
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
  FROM f)
SELECT export_file, count(*) AS lines, count(*) FILTER (WHERE reason IS NULL) AS valid_lines,
       count(*) FILTER (WHERE reason = 'field_count') AS field_count,
       count(*) FILTER (WHERE reason = 'bad_date') AS bad_date,
       count(*) FILTER (WHERE reason = 'bad_int') AS bad_int
FROM r GROUP BY export_file
