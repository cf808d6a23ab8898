SELECT reading_date, meter_id,
       sum(reading_value) AS reading_value_sum_day,
       sum(reading_value_multiplier) AS reading_value_multiplier_sum_day
FROM enriched GROUP BY ALL
