SELECT feed,
       row_number() OVER (
           PARTITION BY feed
           ORDER BY arrival_timestamp DESC NULLS LAST, reading_timestamp DESC NULLS LAST,
                    meter_id NULLS LAST, reading_value NULLS LAST, reading_type NULLS LAST
       )::INT AS row_no,
       * EXCLUDE (feed)
FROM deliveries QUALIFY row_no <= 10
