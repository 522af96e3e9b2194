-- Clean tickets read back from CSV without a schema: every column is the written text.
SELECT fault_id, province, city, user_id, user_number, strftime(fault_time, '%Y-%m-%d') AS fault_time,
       CAST(value1 AS VARCHAR) AS value1, CAST(value2 AS VARCHAR) AS value2, CAST(value3 AS VARCHAR) AS value3,
       mood, service, service_detail, fault, fault_type, acs_way, detail
FROM source_data
