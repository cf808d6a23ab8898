WITH stored AS (
    SELECT meter_id, reading_date, max(voltage_multiplier) AS factor, true AS known
    FROM meter_voltage GROUP BY meter_id, reading_date
), chained AS (
    SELECT update_id, meter_id, reading_date, known, voltage_multiplier AS new_multiplier,
           lag(voltage_multiplier, 1, factor) OVER (
               PARTITION BY meter_id, reading_date ORDER BY update_id) AS earlier
    FROM (SELECT DISTINCT * FROM voltage_updates) LEFT JOIN stored USING (meter_id, reading_date)
)
SELECT update_id, meter_id, reading_date,
       if(known, earlier, NULL) AS old_multiplier, new_multiplier,
       CASE WHEN known IS NULL THEN 'unmatched'
            WHEN earlier IS DISTINCT FROM new_multiplier THEN 'changed'
            ELSE 'unchanged' END AS outcome
FROM chained
