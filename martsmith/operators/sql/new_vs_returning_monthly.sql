-- New versus returning customers per month, delivered orders only.
WITH act AS (
    SELECT DISTINCT customer_unique_id AS cu, CAST(date_trunc('month', purchase_ts) AS DATE) AS month
    FROM order_fact
    WHERE order_status = 'delivered' AND customer_unique_id IS NOT NULL AND purchase_ts IS NOT NULL
), f AS (SELECT cu, min(month) AS first_month FROM act GROUP BY cu)
SELECT a.month,
       CAST(count(*) FILTER (WHERE a.month = f.first_month) AS BIGINT) AS new_customers,
       CAST(count(*) FILTER (WHERE a.month > f.first_month) AS BIGINT) AS returning_customers
FROM act a JOIN f USING (cu)
GROUP BY a.month
