SELECT meter_id, voltage_multiplier, reading_date FROM meter_voltage
