SELECT meter_id, reading_timestamp, reading_type, arrival_timestamp,
       count(DISTINCT reading_value) AS distinct_values,
       min(reading_value) AS low_value, max(reading_value) AS high_value,
       count(DISTINCT feed)::INT AS feed_count
FROM (SELECT * FROM usable WHERE reading_value IS NOT NULL AND reading_type IN ('A', 'B', 'C', 'D')
      QUALIFY arrival_timestamp = max(arrival_timestamp) OVER (
          PARTITION BY meter_id, reading_timestamp, reading_type))
GROUP BY ALL HAVING distinct_values > 1
