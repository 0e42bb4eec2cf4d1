WITH causes AS (
    SELECT
        *,
        CASE
            WHEN row_number() OVER (PARTITION BY kafka_topic, kafka_partition, kafka_offset) > 1 THEN 'repeated'
            WHEN NOT is_storable THEN 'unstorable'
            WHEN rank() OVER (
                PARTITION BY is_storable, lower(event_id) ORDER BY kafka_topic, kafka_partition, kafka_offset
            ) > 1 THEN 'resent'
            ELSE 'clean'
        END AS cause
    FROM decoded
)
SELECT
    date_trunc('hour', event_time) AS hour_start,
    sum(line_total)::DECIMAL(24, 2) AS mart_revenue,
    sum(IF(cause = 'repeated', line_total, 0))::DECIMAL(24, 2) AS repeated_revenue,
    sum(IF(cause = 'unstorable', line_total, 0))::DECIMAL(24, 2) AS unstorable_revenue,
    sum(IF(cause = 'resent', line_total, 0))::DECIMAL(24, 2) AS resent_revenue,
    sum(IF(cause = 'clean', line_total, 0))::DECIMAL(24, 2) AS clean_revenue
FROM causes
WHERE is_sale
GROUP BY ALL
