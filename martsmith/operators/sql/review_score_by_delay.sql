-- Mean review score of delivered orders per delivery-delay bucket.
WITH d AS (
    SELECT avg_review_score AS s,
           date_diff('day', CAST(estimated_delivery_ts AS DATE), CAST(delivered_ts AS DATE)) AS delay
    FROM order_fact
    WHERE order_status = 'delivered' AND delivered_ts IS NOT NULL
      AND estimated_delivery_ts IS NOT NULL AND avg_review_score IS NOT NULL
), b AS (
    SELECT *, CASE WHEN delay < 0 THEN 'early' WHEN delay = 0 THEN 'on_time'
                   WHEN delay <= 3 THEN 'late_1_3' WHEN delay <= 7 THEN 'late_4_7'
                   ELSE 'late_8_plus' END AS delay_bucket,
              CASE WHEN delay < 0 THEN 0 WHEN delay = 0 THEN 1 WHEN delay <= 3 THEN 2
                   WHEN delay <= 7 THEN 3 ELSE 4 END AS bucket_order
    FROM d
), t AS (
    SELECT delay_bucket, bucket_order, CAST(count(*) AS HUGEINT) AS n,
           CAST(sum(CAST(s AS DECIMAL(18,2))) * 100 AS HUGEINT) AS sc,
           CAST(count(*) FILTER (WHERE s <= 2) AS HUGEINT) AS low
    FROM b GROUP BY 1, 2
)
SELECT delay_bucket, CAST(bucket_order AS INTEGER) AS bucket_order, CAST(n AS BIGINT) AS reviewed_orders,
       CAST(sign(sc) * ((2 * abs(sc) + n) // (2 * n)) AS DOUBLE) / 100 AS avg_review_score,
       CAST((20000 * low + n) // (2 * n) AS DOUBLE) / 100 AS low_score_pct
FROM t
