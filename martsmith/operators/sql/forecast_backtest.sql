-- Weekday-mean forecast checked on the seven latest dates, from earlier history only.
WITH d AS (SELECT trip_date, count(*) AS trips FROM trip_fact GROUP BY 1),
tests AS (SELECT * FROM d ORDER BY trip_date DESC LIMIT 7),
hist AS (SELECT * FROM d WHERE trip_date < (SELECT min(trip_date) FROM tests)),
m AS (SELECT dayofweek(trip_date) AS dow, CAST(sum(trips) AS HUGEINT) AS s, CAST(count(*) AS HUGEINT) AS n FROM hist GROUP BY 1)
SELECT t.trip_date, CAST(dayofweek(t.trip_date) AS INTEGER) AS dow, CAST(t.trips AS BIGINT) AS actual_trips,
       CAST((2 * m.s + m.n) // (2 * m.n) AS BIGINT) AS forecast_trips,
       CAST((2 * m.s + m.n) // (2 * m.n) - t.trips AS BIGINT) AS error
FROM tests t LEFT JOIN m ON m.dow = dayofweek(t.trip_date)
