SELECT reading_date, region,
       row_number() OVER (PARTITION BY reading_date, region ORDER BY scaled_sum DESC, meter_id)::INT
           AS rank_no,
       meter_id, scaled_sum
FROM (SELECT reading_date, region, meter_id, round(sum(reading_value_multiplier), 2) AS scaled_sum
      FROM enriched WHERE reading_value_multiplier IS NOT NULL GROUP BY ALL)
QUALIFY rank_no <= 10
