-- Twenty routes with the most trips.
SELECT * FROM top_routes
ORDER BY trips DESC, pickup_zone, dropoff_zone, pickup_borough, dropoff_borough LIMIT 20
