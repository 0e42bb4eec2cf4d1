WITH arrivals AS (
    SELECT epoch(date_trunc('second', msg_timestamp)) AS second, unnest([1, 5, 10, 30, 60, 300]) AS trigger_seconds
    FROM order_topic
),
batches AS (
    SELECT trigger_seconds, count(*) AS messages
    FROM arrivals
    GROUP BY trigger_seconds, floor(second / trigger_seconds)
)
SELECT
    trigger_seconds,
    count(*) AS batches,
    list(messages ORDER BY messages)[(50 * count(*) + 99) // 100] AS p50_messages,
    list(messages ORDER BY messages)[(99 * count(*) + 99) // 100] AS p99_messages,
    max(messages) AS most_messages
FROM batches
GROUP BY trigger_seconds
