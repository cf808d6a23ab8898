SELECT feed,
       if(arrival_timestamp <= TIMESTAMPTZ '2024-03-02 00:00:00Z',
          TIMESTAMPTZ '2024-03-02 00:00:00Z', TIMESTAMPTZ '2024-03-13 00:00:00Z') AS loaded_at,
       reading_date, count(*) AS row_count, sum(reading_value) AS value_sum,
       max(arrival_timestamp) AS latest_arrival
FROM shaped WHERE arrival_timestamp IS NOT NULL GROUP BY ALL
