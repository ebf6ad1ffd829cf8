-- Valid trips whose pickup date lies outside their file's month, per file and date.
SELECT source_file, trip_date, CAST(count(*) AS BIGINT) AS trips
FROM trip_fact
WHERE regexp_extract(source_file, '_tripdata_(\d{4}-\d{2})\.parquet$', 1) <> ''
  AND strftime(trip_date, '%Y-%m') <> regexp_extract(source_file, '_tripdata_(\d{4}-\d{2})\.parquet$', 1)
GROUP BY 1, 2
