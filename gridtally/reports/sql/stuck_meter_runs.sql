SELECT meter_id, min(reading_timestamp) AS run_start, max(reading_timestamp) AS run_end,
       count(*) AS readings, reading_value AS stuck_value
FROM (SELECT *, row_number() OVER (PARTITION BY meter_id ORDER BY reading_timestamp)
                - row_number() OVER (PARTITION BY meter_id, reading_value
                                     ORDER BY reading_timestamp) AS run
      FROM readings WHERE reading_value IS NOT NULL)
GROUP BY meter_id, reading_value, run HAVING count(*) >= 8
