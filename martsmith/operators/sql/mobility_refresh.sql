-- Validation rows after the full mobility run.
SELECT name, rows, rows > 0 AS passed, CAST(NULL AS VARCHAR) AS error FROM (
    SELECT 'taxi_trips' AS name, CAST(count(*) AS BIGINT) AS rows FROM taxi_trips
    UNION ALL SELECT 'taxi_zones', CAST(count(*) AS BIGINT) FROM taxi_zones
    UNION ALL SELECT 'trip_fact', CAST(count(*) AS BIGINT) FROM trip_fact
    UNION ALL SELECT 'mobility_kpi_snapshot', CAST(count(*) AS BIGINT) FROM mobility_kpi_snapshot
    UNION ALL SELECT 'hourly_demand', CAST(count(*) AS BIGINT) FROM hourly_demand
    UNION ALL SELECT 'daily_borough_demand', CAST(count(*) AS BIGINT) FROM daily_borough_demand
    UNION ALL SELECT 'top_routes', CAST(count(*) AS BIGINT) FROM top_routes
)
