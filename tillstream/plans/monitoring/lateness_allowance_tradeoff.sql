WITH clocked AS (
    SELECT window_end, line_total,
        max(event_time) OVER (
            ORDER BY floor(epoch_us(kafka_timestamp) / 10000000) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS clock
    FROM sales
)
SELECT
    allowance_seconds,
    (SELECT count(*) FROM sales) AS all_sales,
    count(window_end) AS lost_sales,
    coalesce(sum(line_total), 0)::DECIMAL(24, 2) AS lost_revenue,
    count(DISTINCT window_end) AS windows_affected
FROM (SELECT unnest([0, 30, 60, 120, 300, 900, 3600]) AS allowance_seconds)
LEFT JOIN clocked ON epoch_us(clock) - epoch_us(window_end) >= allowance_seconds::BIGINT * 1000000
GROUP BY allowance_seconds
