-- Row counts of the five main mobility tables.
SELECT 'analytics.fact_trip' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM trip_fact
UNION ALL SELECT 'analytics.hourly_demand', CAST(count(*) AS BIGINT) FROM hourly_demand
UNION ALL SELECT 'analytics.daily_borough_demand', CAST(count(*) AS BIGINT) FROM daily_borough_demand
UNION ALL SELECT 'analytics.top_routes', CAST(count(*) AS BIGINT) FROM top_routes
UNION ALL SELECT 'analytics.forecast_next_7_days', CAST(count(*) AS BIGINT) FROM weekday_forecast_7d
