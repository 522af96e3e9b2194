-- Clean tickets read back from JSON documents with an inferred schema.
SELECT fault_id, province, city, user_id, user_number, strftime(fault_time, '%Y-%m-%d') AS fault_time,
       CAST(value1 AS BIGINT) AS value1, CAST(value2 AS BIGINT) AS value2, CAST(value3 AS BIGINT) AS value3,
       mood, service, service_detail, fault, fault_type, acs_way, detail
FROM source_data
