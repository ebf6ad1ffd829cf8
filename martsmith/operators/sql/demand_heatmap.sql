-- Trips by hour of day and weekday (Sunday = d0).
SELECT pickup_hour,
       CAST(COALESCE(sum(trips) FILTER (WHERE dayofweek(trip_date) = 0), 0) AS BIGINT) AS d0,
       CAST(COALESCE(sum(trips) FILTER (WHERE dayofweek(trip_date) = 1), 0) AS BIGINT) AS d1,
       CAST(COALESCE(sum(trips) FILTER (WHERE dayofweek(trip_date) = 2), 0) AS BIGINT) AS d2,
       CAST(COALESCE(sum(trips) FILTER (WHERE dayofweek(trip_date) = 3), 0) AS BIGINT) AS d3,
       CAST(COALESCE(sum(trips) FILTER (WHERE dayofweek(trip_date) = 4), 0) AS BIGINT) AS d4,
       CAST(COALESCE(sum(trips) FILTER (WHERE dayofweek(trip_date) = 5), 0) AS BIGINT) AS d5,
       CAST(COALESCE(sum(trips) FILTER (WHERE dayofweek(trip_date) = 6), 0) AS BIGINT) AS d6
FROM hourly_demand GROUP BY pickup_hour
