-- All orders of the customer with most orders.
SELECT * FROM order_fact WHERE customer_unique_id = (
    SELECT customer_unique_id FROM order_fact GROUP BY ALL ORDER BY count(*) DESC, customer_unique_id LIMIT 1)
