-- Share of each first-purchase cohort active 0 to 6 calendar months later.
WITH act AS (
    SELECT DISTINCT customer_unique_id AS cu, CAST(date_trunc('month', purchase_ts) AS DATE) AS month
    FROM order_fact
    WHERE order_status = 'delivered' AND customer_unique_id IS NOT NULL AND purchase_ts IS NOT NULL
), f AS (SELECT cu, min(month) AS first_month FROM act GROUP BY cu),
c AS (
    SELECT f.first_month AS cohort_month,
           CAST((year(a.month) - year(f.first_month)) * 12 + month(a.month) - month(f.first_month) AS INTEGER) AS month_number
    FROM act a JOIN f USING (cu)
), cells AS (
    SELECT cohort_month, month_number, CAST(count(*) AS HUGEINT) AS active
    FROM c WHERE month_number BETWEEN 0 AND 6 GROUP BY 1, 2
), sizes AS (SELECT cohort_month, active AS size FROM cells WHERE month_number = 0)
SELECT cohort_month, month_number, CAST(active AS BIGINT) AS active_customers,
       CAST((20000 * active + size) // (2 * size) AS DOUBLE) / 100 AS retention_pct
FROM cells JOIN sizes USING (cohort_month)
