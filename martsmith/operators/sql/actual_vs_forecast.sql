-- The seven latest actual days followed by the seven-day forecast.
SELECT * FROM (
    (SELECT trip_date AS day, 'actual' AS kind, CAST(count(*) AS BIGINT) AS trips
     FROM trip_fact GROUP BY trip_date ORDER BY trip_date DESC LIMIT 7)
    UNION ALL
    (SELECT forecast_date, 'forecast', forecast_trips FROM weekday_forecast_7d)
)
