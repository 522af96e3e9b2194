-- Fault sites numbered by province, city, most tickets first (the load stamp is added by the job).
SELECT province, city, detail, user_id, acs_way, fault_type, fault, num,
       row_number() OVER (ORDER BY province, city, num DESC, detail, user_id, acs_way, fault_type, fault) AS fault_id
FROM (SELECT province, city, detail, user_id, acs_way, fault_type, fault, count(*) AS num
      FROM source_data GROUP BY province, city, detail, user_id, acs_way, fault_type, fault)
