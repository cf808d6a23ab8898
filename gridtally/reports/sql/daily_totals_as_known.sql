WITH known AS (
    SELECT meter_id, reading_date, reading_timestamp,
           arg_max(reading_value, (arrival_timestamp, reading_value))
               FILTER (arrival_timestamp <= reading_date + INTERVAL 25 HOUR) AS at_first,
           arg_max(reading_value, (arrival_timestamp, reading_value))
               FILTER (arrival_timestamp <= reading_date + INTERVAL 96 HOUR) AS at_interim,
           arg_max(reading_value, (arrival_timestamp, reading_value)) AS at_last
    FROM usable GROUP BY meter_id, reading_date, reading_timestamp
)
SELECT meter_id, reading_date, sum(at_first) AS first_sum, sum(at_interim) AS interim_sum,
       sum(at_last) AS final_sum,
       count(*) FILTER (at_first IS DISTINCT FROM at_last) AS restated_readings
FROM known GROUP BY ALL
