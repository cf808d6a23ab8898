SELECT meter_id, reading_timestamp,
       arg_max(reading_value, standing) AS reading_value,
       arg_max(feed, standing) FILTER (reading_value IS NOT NULL) AS value_feed,
       arg_max(arrival_timestamp, standing) FILTER (reading_value IS NOT NULL) AS value_arrival,
       arg_max(reading_type_a, standing) AS reading_type_a,
       arg_max(reading_type_b, standing) AS reading_type_b,
       arg_max(reading_type_c, standing) AS reading_type_c,
       arg_max(reading_type_d, standing) AS reading_type_d,
       count(*) AS deliveries
FROM (SELECT *, row_number() OVER (ORDER BY arrival_timestamp, feed, reading_value) AS standing
      FROM usable)
GROUP BY meter_id, reading_timestamp
