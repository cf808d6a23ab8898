SELECT meter_id, date_trunc('month', reading_date)::DATE AS month_start, region,
       count(*) AS readings, count(*) - count(reading_value_multiplier) AS unscaled_readings,
       round(sum(reading_value_multiplier), 2) AS scaled_total,
       max(reading_value_multiplier) AS peak_value,
       first(reading_timestamp ORDER BY reading_value_multiplier DESC, reading_timestamp)
           FILTER (reading_value_multiplier IS NOT NULL) AS peak_timestamp
FROM enriched GROUP BY ALL
