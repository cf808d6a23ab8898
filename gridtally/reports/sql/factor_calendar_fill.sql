SELECT c.meter_id, c.reading_date,
       arg_max(voltage_multiplier, (v.reading_date, voltage_multiplier)) AS voltage_multiplier,
       max(v.reading_date) AS factor_date
FROM (SELECT meter_id, DATE '2024-02-01' + unnest(range(60))::INT AS reading_date
      FROM (SELECT meter_id FROM meter_voltage UNION SELECT meter_id FROM meter_topology)
      WHERE meter_id IS NOT NULL) c
LEFT JOIN meter_voltage v ON v.meter_id = c.meter_id AND v.reading_date <= c.reading_date
 AND v.voltage_multiplier IS NOT NULL
GROUP BY c.meter_id, c.reading_date
