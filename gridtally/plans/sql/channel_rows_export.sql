SELECT meter_id, reading_timestamp, channel,
       arg_max(reading_value, (arrival_timestamp, reading_value))
           FILTER (reading_type = channel) AS channel_value,
       max(arrival_timestamp)
           FILTER (reading_type = channel AND reading_value IS NOT NULL) AS channel_arrival
FROM (SELECT *, unnest(['A', 'B', 'C', 'D']) AS channel FROM usable)
GROUP BY ALL
