-- Hours of the day ranked by mean trips per clock hour with trips.
WITH t AS (
    SELECT pickup_hour, CAST(sum(trips) AS HUGEINT) AS trips, CAST(count(*) AS HUGEINT) AS hours
    FROM hourly_demand GROUP BY pickup_hour
), r AS (
    SELECT pickup_hour, trips, CAST((200 * trips + hours) // (2 * hours) AS DOUBLE) / 100 AS avg_trips FROM t
)
SELECT pickup_hour, CAST(trips AS BIGINT) AS trips, avg_trips,
       CAST(row_number() OVER (ORDER BY avg_trips DESC, pickup_hour) AS INTEGER) AS demand_rank
FROM r
