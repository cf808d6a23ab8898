SELECT f.feed, count(d.feed) AS row_count, count(DISTINCT meter_id) AS meter_count,
       coalesce(max(reading_timestamp), TIMESTAMPTZ '2024-01-01 00:00:00Z') AS high_water,
       coalesce(max(reading_timestamp) FILTER (reading_timestamp <= arrival_timestamp),
                TIMESTAMPTZ '2024-01-01 00:00:00Z') AS trusted_high_water,
       trusted_high_water + INTERVAL 12 HOUR AS next_batch_end,
       max(arrival_timestamp) AS latest_arrival
FROM (VALUES (1), (2), (3)) f(feed) LEFT JOIN deliveries d ON d.feed = f.feed
GROUP BY f.feed
