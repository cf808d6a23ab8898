SELECT meter_id, reading_timestamp, reading_value,
       ('0x' || md5('42|' || meter_id || '|' || epoch_us(reading_timestamp))[:8])::BIGINT AS draw
FROM readings ORDER BY draw, meter_id, reading_timestamp LIMIT 1000
