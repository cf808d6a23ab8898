WITH pieces AS (
    SELECT *, lead(bound) OVER (PARTITION BY meter_id ORDER BY bound) AS next_bound
    FROM (SELECT DISTINCT meter_id, unnest([starting_timestamp, ending_timestamp]) AS bound
          FROM intervals)
), decided AS (
    SELECT p.*, region
    FROM pieces p JOIN meter_topology t
      ON t.meter_id = p.meter_id AND starting_timestamp <= bound AND bound < ending_timestamp
    QUALIFY row_number() OVER (
        PARTITION BY p.meter_id, bound
        ORDER BY update_timestamp DESC NULLS LAST, region DESC NULLS LAST) = 1
), marked AS (
    SELECT *, (lag(next_bound) OVER by_time IS DISTINCT FROM bound
               OR lag(region) OVER by_time IS DISTINCT FROM region)::INT AS opens
    FROM decided WINDOW by_time AS (PARTITION BY meter_id ORDER BY bound)
)
SELECT meter_id, min(bound) AS starting_timestamp, max(next_bound) AS ending_timestamp, region
FROM (SELECT *, sum(opens) OVER (PARTITION BY meter_id ORDER BY bound) AS stretch FROM marked)
GROUP BY meter_id, stretch, region
