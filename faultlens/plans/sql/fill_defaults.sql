-- Raw tickets with missing optional fields replaced by their defaults.
SELECT fault_id, province, city, user_id, coalesce(user_number, '未预留电话') AS user_number,
       fault_time, coalesce(value1, 0) AS value1, coalesce(value2, 0) AS value2,
       coalesce(value3, 0) AS value3, coalesce(mood, '无') AS mood,
       coalesce(service, '未标注') AS service, coalesce(service_detail, '未标注') AS service_detail,
       coalesce(fault, '未知错误') AS fault, coalesce(fault_type, '未知类型') AS fault_type,
       coalesce(acs_way, '未知接入方式') AS acs_way, coalesce(detail, '未知地址') AS detail, received_at
FROM raw_tickets
