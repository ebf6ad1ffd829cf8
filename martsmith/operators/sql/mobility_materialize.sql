-- Row counts of the eight stored mobility tables.
SELECT 'fact_trip' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM trip_fact
UNION ALL SELECT 'kpi_snapshot', CAST(count(*) AS BIGINT) FROM mobility_kpi_snapshot
UNION ALL SELECT 'hourly_demand', CAST(count(*) AS BIGINT) FROM hourly_demand
UNION ALL SELECT 'daily_borough_demand', CAST(count(*) AS BIGINT) FROM daily_borough_demand
UNION ALL SELECT 'zone_demand', CAST(count(*) AS BIGINT) FROM zone_demand
UNION ALL SELECT 'payment_mix', CAST(count(*) AS BIGINT) FROM trip_payment_mix
UNION ALL SELECT 'top_routes', CAST(count(*) AS BIGINT) FROM top_routes
UNION ALL SELECT 'forecast_next_7_days', CAST(count(*) AS BIGINT) FROM weekday_forecast_7d
