-- Rows loaded per trip file, plus the zone lookup.
SELECT source_file AS source, CAST(count(*) AS BIGINT) AS rows FROM taxi_trips GROUP BY source_file
UNION ALL SELECT 'taxi_zones', CAST(count(*) AS BIGINT) FROM taxi_zones
