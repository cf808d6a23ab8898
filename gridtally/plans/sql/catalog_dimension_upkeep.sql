WITH run_cuts AS (
    SELECT *, if(requested_at::DATE = DATE '2024-03-08', 2, 3) AS run FROM valid_cuts
    QUALIFY cut_id = min(cut_id) OVER (
        PARTITION BY run, meter_id, starting_timestamp, ending_timestamp)
), second_cuts AS (
    SELECT * FROM run_cuts
    SEMI JOIN meter_topology USING (meter_id, starting_timestamp, ending_timestamp)
    WHERE run = 2
), after_second AS (
    SELECT meter_id, starting_timestamp, ending_timestamp, region, update_timestamp
    FROM meter_topology ANTI JOIN second_cuts USING (meter_id, starting_timestamp, ending_timestamp)
    UNION SELECT meter_id, starting_timestamp, cut, first_region, requested_at FROM second_cuts
    UNION SELECT meter_id, cut, ending_timestamp, second_region, requested_at FROM second_cuts
), third_cuts AS (
    SELECT * FROM run_cuts
    SEMI JOIN after_second USING (meter_id, starting_timestamp, ending_timestamp)
    WHERE run = 3
), after_third AS (
    SELECT *
    FROM after_second ANTI JOIN third_cuts USING (meter_id, starting_timestamp, ending_timestamp)
    UNION SELECT meter_id, starting_timestamp, cut, first_region, requested_at FROM third_cuts
    UNION SELECT meter_id, cut, ending_timestamp, second_region, requested_at FROM third_cuts
)
SELECT 'factors' AS table_name, meter_id, reading_date, voltage_multiplier FROM merged_factors
UNION ALL BY NAME SELECT 'topology' AS table_name, * FROM after_third
