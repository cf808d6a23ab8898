SELECT meter_id, reading_timestamp, count(feed) AS deliveries,
       min(arrival_timestamp) AS first_arrival
FROM (SELECT meter_id,
             unnest(generate_series(TIMESTAMPTZ '2024-02-26 00:00:00Z',
                                    TIMESTAMPTZ '2024-03-07 00:00:00Z',
                                    INTERVAL 15 MINUTE)) AS reading_timestamp
      FROM (SELECT DISTINCT meter_id FROM meter_topology WHERE meter_id IS NOT NULL))
LEFT JOIN usable USING (meter_id, reading_timestamp)
GROUP BY ALL
