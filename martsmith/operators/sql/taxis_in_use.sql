-- Taxis with passengers per clock hour: rides cut at hour borders, then counted within each hour.
WITH t AS (
    SELECT coalesce(pickup_borough, 'Unknown') AS b, pickup_ts AS p, dropoff_ts AS d FROM trip_fact WHERE dropoff_ts > pickup_ts
), g AS (SELECT b, p, d FROM t UNION ALL SELECT NULL, p, d FROM t), h AS (
    SELECT b, p, d, unnest(generate_series(date_trunc('hour', p), d - INTERVAL 1 MICROSECOND, INTERVAL 1 HOUR)) AS h FROM g
), c AS (SELECT b, h, greatest(p, h) AS s, least(d, h + INTERVAL 1 HOUR) AS e FROM h), m AS (
    SELECT b, h, ts, sum(n) AS n FROM (SELECT b, h, s AS ts, 1 AS n FROM c UNION ALL SELECT b, h, e, -1 FROM c) GROUP BY ALL
), r AS (SELECT b, h, sum(n) OVER (PARTITION BY b, h ORDER BY ts) AS n FROM m),
peak AS (SELECT b, h, max(n) AS n FROM r GROUP BY ALL),
used AS (SELECT b, h, CAST(sum(epoch_us(e) - epoch_us(s)) AS HUGEINT) AS us FROM c GROUP BY ALL)
SELECT peak.b AS pickup_borough, CAST(peak.h AS TIMESTAMP) AS hour_ts, CAST(peak.n AS BIGINT) AS peak_taxis,
       CAST((200 * us + 3600000000) // 7200000000 AS DOUBLE) / 100 AS avg_taxis
FROM peak JOIN used ON peak.b IS NOT DISTINCT FROM used.b AND peak.h = used.h
