-- Stored trips after adding January to March 2025 one month at a time.
SELECT * FROM trip_conform
WHERE source_file IN ('yellow_tripdata_2025-01.parquet', 'yellow_tripdata_2025-02.parquet',
                      'yellow_tripdata_2025-03.parquet')
