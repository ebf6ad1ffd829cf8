-- Five headline commerce findings as (insight, subject, value).
SELECT * FROM (
    (SELECT 'revenue_change_latest_month' AS insight, strftime(month, '%Y-%m-%d') AS subject,
            mom_revenue_pct AS value
     FROM monthly_revenue_orders WHERE month IS NOT NULL ORDER BY month DESC LIMIT 1)
    UNION ALL
    (SELECT 'top_category_share', category, share_pct FROM category_leaders
     ORDER BY revenue DESC, category LIMIT 1)
    UNION ALL
    (SELECT 'repeat_rate', 'all', repeat_rate_pct FROM customer_repeat_rate)
    UNION ALL
    (SELECT 'worst_on_time_state', customer_state, on_time_pct FROM delivery_sla_by_state
     ORDER BY on_time_pct ASC NULLS LAST, customer_state LIMIT 1)
    UNION ALL
    (SELECT 'worst_on_time_state_delay', customer_state, avg_delay_days FROM delivery_sla_by_state
     ORDER BY on_time_pct ASC NULLS LAST, customer_state LIMIT 1)
    UNION ALL
    (SELECT 'peak_failure_month', strftime(month, '%Y-%m-%d'), failed_order_pct FROM failed_order_trend
     WHERE month IS NOT NULL ORDER BY failed_order_pct DESC NULLS LAST, month LIMIT 1)
)
