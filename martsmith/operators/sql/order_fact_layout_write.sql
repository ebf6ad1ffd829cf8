-- The stored order fact holds exactly the order fact rows.
SELECT * FROM order_fact
