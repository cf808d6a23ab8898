SELECT *, starting_timestamp::DATE AS starting_date, ending_timestamp::DATE AS ending_date
FROM meter_topology
