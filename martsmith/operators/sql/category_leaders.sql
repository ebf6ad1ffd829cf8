-- Top ten categories by revenue with their share of all category revenue.
WITH t AS (SELECT *, CAST(CAST(revenue AS DECIMAL(18,2)) * 100 AS HUGEINT) AS rc FROM top_categories),
g AS (SELECT sum(rc) AS total FROM t)
SELECT category, revenue, orders,
       CASE WHEN total <> 0 THEN CAST(sign(rc) * sign(total) * ((20000 * abs(rc) + abs(total)) // (2 * abs(total))) AS DOUBLE) / 100 END AS share_pct
FROM t, g
ORDER BY revenue DESC, category
LIMIT 10
