WITH marked AS (
    SELECT *,
           previous_no IS NULL OR previous_no IS DISTINCT FROM lag(snapshot_no) OVER same AS opens,
           next_no IS NULL OR next_no IS DISTINCT FROM lead(snapshot_no) OVER same AS closes
    FROM copies
    WINDOW same AS (PARTITION BY meter_id, starting_timestamp, ending_timestamp, region,
                    update_timestamp ORDER BY snapshot_no)
)
SELECT meter_id, starting_timestamp, ending_timestamp, region, update_timestamp,
       snapshot_no AS from_snapshot,
       min(if(closes, next_no, NULL)) OVER (
           PARTITION BY meter_id, starting_timestamp, ending_timestamp
           ORDER BY snapshot_no DESC) AS to_snapshot
FROM marked QUALIFY opens
