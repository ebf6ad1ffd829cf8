-- Seven-day forecast: mean daily trips of the same weekday over all history.
WITH d AS (SELECT trip_date, count(*) AS trips FROM trip_fact GROUP BY 1),
m AS (SELECT dayofweek(trip_date) AS dow, CAST(sum(trips) AS HUGEINT) AS s, CAST(count(*) AS HUGEINT) AS n FROM d GROUP BY 1),
days AS (SELECT (SELECT max(trip_date) FROM d) + CAST(i AS INTEGER) AS forecast_date FROM range(1, 8) r(i))
SELECT days.forecast_date, CAST(dayofweek(days.forecast_date) AS INTEGER) AS dow,
       CAST((2 * m.s + m.n) // (2 * m.n) AS BIGINT) AS forecast_trips
FROM days JOIN m ON m.dow = dayofweek(days.forecast_date)
WHERE days.forecast_date IS NOT NULL
