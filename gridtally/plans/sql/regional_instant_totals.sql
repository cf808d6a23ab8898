SELECT reading_date, reading_timestamp, region,
       sum(reading_value) AS reading_value_sum_region,
       sum(reading_value_multiplier) AS reading_value_multiplier_sum_region
FROM enriched GROUP BY ALL
