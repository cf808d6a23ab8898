SELECT reading_date, region, count(*) AS readings,
       count(*) - count(factor) AS readings_without_factor,
       sum(reading_value) AS raw_sum, sum(reading_value * factor) AS scaled_sum
FROM (SELECT reading_date, reading_value, max(voltage_multiplier) AS factor,
             first(region ORDER BY update_timestamp DESC NULLS LAST, region DESC NULLS LAST)
                 AS region
      FROM enriched GROUP BY meter_id, reading_timestamp, reading_date, reading_value)
GROUP BY reading_date, region
