-- Ten states with the longest mean delay against the estimate.
SELECT * FROM delivery_sla_by_state
ORDER BY avg_delay_days DESC NULLS LAST, customer_state
LIMIT 10
