-- Clean tickets numbered by province, newest fault day first, then all other columns.
SELECT fault_id, province, fault_time,
       row_number() OVER (ORDER BY province, fault_time DESC, fault_id, city, user_id, user_number,
                          value1, value2, value3, mood, service, service_detail, fault, fault_type,
                          acs_way, detail) AS row_id
FROM source_data
