WITH counted AS (
    SELECT *,
           (SELECT count(*) FROM meter_voltage v
            WHERE v.meter_id = r.meter_id AND v.reading_date = r.reading_date) AS factors,
           (SELECT count(*) FROM intervals i
            WHERE i.meter_id = r.meter_id AND starting_timestamp <= reading_timestamp
              AND reading_timestamp < ending_timestamp) AS spans
    FROM readings r
)
SELECT reading_date, count(*) AS readings,
       count(*) FILTER (factors = 0) AS no_factor, count(*) FILTER (factors > 1) AS many_factors,
       count(*) FILTER (spans = 0) AS no_interval, count(*) FILTER (spans > 1) AS many_intervals,
       sum(greatest(factors, 1) * greatest(spans, 1))::BIGINT AS enriched_rows,
       sum(reading_value) AS current_sum,
       sum(reading_value * greatest(factors, 1) * greatest(spans, 1)) AS enriched_sum
FROM counted GROUP BY reading_date
