WITH audited AS (
    SELECT *, (line_total - quantity * unit_price::DECIMAL(26, 2))::DECIMAL(24, 2) AS excess FROM raw_order_events
)
SELECT event_id, 'total_mismatch' AS finding, order_id, excess AS total_excess FROM audited WHERE excess <> 0
UNION ALL
SELECT event_id, 'unknown_status', order_id, NULL
FROM audited
WHERE status NOT IN ('created', 'paid', 'shipped', 'delivered', 'cancelled')
UNION ALL
SELECT event_id, 'future_time', order_id, NULL FROM audited WHERE event_time > received_at + INTERVAL 2 MINUTE
UNION ALL
SELECT event_id, 'blank_city', order_id, NULL FROM audited WHERE replace(city, ' ', '') = ''
