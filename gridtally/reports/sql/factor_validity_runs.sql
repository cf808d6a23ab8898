WITH daily AS (
    SELECT meter_id, reading_date, max(voltage_multiplier) AS factor
    FROM meter_voltage
    WHERE meter_id IS NOT NULL AND reading_date IS NOT NULL AND voltage_multiplier IS NOT NULL
    GROUP BY ALL
), firsts AS (
    SELECT * FROM daily EXCEPT SELECT meter_id, reading_date + 1, factor FROM daily
), lasts AS (
    SELECT * FROM daily EXCEPT SELECT meter_id, reading_date - 1, factor FROM daily
)
SELECT f.meter_id, f.reading_date AS first_date, min(l.reading_date) AS last_date,
       f.factor AS voltage_multiplier, (last_date - first_date + 1)::INT AS day_count
FROM firsts f JOIN lasts l ON l.meter_id = f.meter_id AND l.reading_date >= f.reading_date
GROUP BY f.meter_id, f.reading_date, f.factor
