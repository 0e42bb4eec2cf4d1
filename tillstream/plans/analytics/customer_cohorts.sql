WITH payments AS (
    SELECT *, min(paid_week) OVER (PARTITION BY customer_id) AS cohort_week
    FROM (SELECT *, date_trunc('week', event_time)::DATE AS paid_week FROM spark_order_events WHERE status = 'paid')
),
activity AS (
    SELECT cohort_week, ((paid_week - cohort_week) // 7)::INTEGER AS weeks_later,
        count(DISTINCT customer_id) AS active_customers, sum(line_total)::DECIMAL(24, 2) AS revenue
    FROM payments
    GROUP BY ALL
)
SELECT *, active_customers / first(active_customers) OVER (PARTITION BY cohort_week ORDER BY weeks_later) AS retention
FROM activity
