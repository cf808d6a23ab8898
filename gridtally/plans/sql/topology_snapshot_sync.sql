SELECT i.*, starting_timestamp::DATE AS starting_date, ending_timestamp::DATE AS ending_date,
       (SELECT max(n.snapshot_no) FROM copy_numbers n
        WHERE NOT EXISTS (
            SELECT 1 FROM copies c
            WHERE c.snapshot_no = n.previous_no AND c.meter_id = i.meter_id
              AND c.starting_timestamp = i.starting_timestamp
              AND c.ending_timestamp = i.ending_timestamp
              AND c.region IS NOT DISTINCT FROM i.region
              AND c.update_timestamp IS NOT DISTINCT FROM i.update_timestamp)) AS changed_in
FROM intervals i
