-- Clean tickets as written to and read back from CSV with their schema.
SELECT fault_id, province, city, user_id, user_number, fault_time, value1, value2, value3, mood,
       service, service_detail, fault, fault_type, acs_way, detail
FROM source_data
