-- Departures and arrivals per zone name, borough, weekday and hour.
WITH e AS (
    SELECT coalesce(pickup_zone, 'Unknown') AS zone, coalesce(pickup_borough, 'Unknown') AS borough, pickup_ts AS t, 1 AS d, 0 AS a
    FROM trip_fact
    UNION ALL SELECT coalesce(dropoff_zone, 'Unknown'), coalesce(dropoff_borough, 'Unknown'), dropoff_ts, 0, 1 FROM trip_fact
)
SELECT zone, borough, CAST(dayofweek(t) AS INTEGER) AS dow, CAST(hour(t) AS INTEGER) AS hour, CAST(sum(d) AS BIGINT) AS departures,
       CAST(sum(a) AS BIGINT) AS arrivals, CAST(sum(a) - sum(d) AS BIGINT) AS net_arrivals
FROM e GROUP BY 1, 2, 3, 4
