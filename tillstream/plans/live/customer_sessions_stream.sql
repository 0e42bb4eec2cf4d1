WITH marked AS (
    SELECT
        *,
        event_time > lag(event_time) OVER (PARTITION BY customer_id ORDER BY event_time) + INTERVAL 15 MINUTE AS opens
    FROM storable
    WHERE status IN ('created', 'paid')
),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY customer_id ORDER BY event_time) AS session FROM marked
)
SELECT
    customer_id,
    min(event_time) AS session_start,
    max(event_time) AS session_end,
    count(*) AS event_count,
    coalesce(sum(line_total) FILTER (status = 'paid'), 0)::DECIMAL(24, 2) AS paid_amount
FROM numbered
GROUP BY customer_id, session
