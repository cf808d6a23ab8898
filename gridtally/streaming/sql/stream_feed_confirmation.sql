SELECT s.meter_id, s.reading_timestamp, s.arrival_timestamp,
       count(DISTINCT m.arrival_timestamp) AS confirmations,
       min(m.arrival_timestamp) AS confirmed_at
FROM usable s
LEFT JOIN iot_source_1 m ON m.meter_id = s.meter_id AND m.reading_timestamp = s.reading_timestamp
 AND abs(epoch_us(m.arrival_timestamp) - epoch_us(s.arrival_timestamp)) <= 86400000000
WHERE s.feed = 2
GROUP BY ALL
