SELECT reading_date, meter_id, reading_hour,
       sum(reading_value) AS reading_value_sum_hour,
       sum(reading_value_multiplier) AS reading_value_multiplier_sum_hour
FROM enriched GROUP BY ALL
