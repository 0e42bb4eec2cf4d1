SELECT
    IF(ahead, date_trunc('minute', kafka_timestamp), window_start) AS window_start,
    CAST(sum(IF(ahead, 0, quantity)) AS BIGINT) AS items_count,
    CAST(sum(IF(ahead, 0, line_total)) AS DECIMAL(24, 2)) AS revenue,
    CAST(sum(IF(ahead, line_total, 0)) AS DECIMAL(24, 2)) AS set_aside_revenue
FROM (
    SELECT *, max(IF(ahead, NULL, event_time)) OVER earlier_deliveries - INTERVAL 2 MINUTE AS cutoff
    FROM (SELECT *, event_time > kafka_timestamp + INTERVAL 1 MINUTE AS ahead FROM sales)
    WINDOW earlier_deliveries AS (ORDER BY epoch(delivery_hour) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
WHERE ahead OR cutoff IS NULL OR window_end > cutoff
GROUP BY 1
