-- Tickets per province and month from 2016 on.
SELECT province, fault_time, count, row_number() OVER (ORDER BY province, fault_time) AS id
FROM (SELECT province, strftime(fault_time, '%Y-%m') AS fault_time, count(*) AS count
      FROM source_data WHERE fault_time >= DATE '2016-01-01' GROUP BY ALL)
