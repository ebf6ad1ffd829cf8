-- Twenty pickup zones with the most trips.
SELECT * FROM zone_demand ORDER BY trips DESC, pickup_zone, pickup_borough LIMIT 20
