SELECT r.*,
       if(status = 'ok', (epoch_us(to_timestamp) - epoch_us(from_timestamp)) // 900000000 + 1, NULL)
           AS ticks_expected,
       if(status = 'ok', count(DISTINCT reading_timestamp), NULL) AS ticks_held
FROM requests r
LEFT JOIN usable u ON u.meter_id = r.meter_id AND reading_value IS NOT NULL
 AND reading_timestamp BETWEEN from_timestamp AND to_timestamp
 AND (epoch_us(reading_timestamp) - epoch_us(from_timestamp)) % 900000000 = 0
GROUP BY request_id, r.meter_id, from_timestamp, to_timestamp, status
