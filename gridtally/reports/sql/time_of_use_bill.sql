WITH zones AS (
    -- DuckDB's list of zones also has some old abbreviations that the IANA database lacks.
    SELECT region, time_zone
    FROM (SELECT * FROM region_time_zones
          QUALIFY row_number() OVER (PARTITION BY region ORDER BY entry_id DESC) = 1)
    WHERE time_zone IN (SELECT name FROM pg_timezone_names())
      AND NOT regexp_full_match(time_zone, '[ABIJNPSV].T|C[ANST]T|E[AC]T|MIT|SystemV/.*')
), zoned AS (
    SELECT *, timezone(coalesce(time_zone, 'UTC'), reading_timestamp) AS local_time
    FROM enriched LEFT JOIN zones USING (region)
), rates AS (
    SELECT local_time, band, price
    FROM (SELECT DISTINCT local_time FROM zoned)
    JOIN tariffs ON valid_from <= local_time::DATE
    WHERE coalesce(local_time::DATE < valid_to, true)
      AND list_contains(weekdays, isodow(local_time))
      AND if(from_hour > to_hour, from_hour <= hour(local_time) OR hour(local_time) < to_hour,
             from_hour <= hour(local_time) AND hour(local_time) < to_hour)
    QUALIFY row_number() OVER (PARTITION BY local_time ORDER BY tariff_id DESC) = 1
)
SELECT meter_id, date_trunc('month', local_time)::DATE AS month_start, band, count(*) AS readings,
       count(*) - count(reading_value_multiplier * price) AS unpriced_readings,
       sum(reading_value_multiplier) AS scaled_total, sum(reading_value_multiplier * price) AS amount
FROM zoned LEFT JOIN rates USING (local_time)
GROUP BY ALL
