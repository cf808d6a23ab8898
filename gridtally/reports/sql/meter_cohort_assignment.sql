SELECT meter_id,
       ('0x' || md5('1|' || meter_id)[:8])::BIGINT / 4294967296 AS draw,
       ['A', 'B', 'C', 'D'][trunc(draw * 4)::INT + 1] AS cohort,
       trunc(('0x' || md5('2|' || meter_id)[:8])::BIGINT / 4294967296 * 720)::INT AS upload_minute
FROM (SELECT meter_id FROM meter_voltage UNION SELECT meter_id FROM meter_topology)
WHERE meter_id IS NOT NULL
