-- Six headline mobility findings as (insight, subject, value).
SELECT * FROM (
    (SELECT 'peak_hour' AS insight, CAST(pickup_hour AS VARCHAR) AS subject, avg_trips AS value
     FROM peak_hours WHERE demand_rank = 1)
    UNION ALL
    (SELECT 'top_borough_share', pickup_borough, trips_share_pct FROM borough_demand
     ORDER BY trips DESC, pickup_borough LIMIT 1)
    UNION ALL
    (SELECT 'avg_total_fare', 'all', avg_total_fare FROM mobility_kpi_snapshot)
    UNION ALL
    (SELECT 'leading_payment_type', payment_type_label, trips_share_pct FROM trip_payment_mix
     ORDER BY trips DESC, payment_type_label LIMIT 1)
    UNION ALL
    (SELECT 'top_route', pickup_zone || ' -> ' || dropoff_zone, CAST(trips AS DOUBLE) FROM route_leaders
     ORDER BY trips DESC, pickup_zone, dropoff_zone, pickup_borough, dropoff_borough LIMIT 1)
    UNION ALL
    (SELECT 'forecast_trips_per_day', 'next_7_days',
            CAST((200 * sum(forecast_trips) + count(*)) // (2 * count(*)) AS DOUBLE) / 100
     FROM weekday_forecast_7d HAVING count(*) > 0)
)
