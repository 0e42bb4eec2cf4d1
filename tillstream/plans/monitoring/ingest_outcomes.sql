WITH screened AS (
    SELECT
        kafka_topic, kafka_partition, kafka_offset, lower(m.event_id) AS event_id,
        CASE
            WHEN NOT is_storable THEN 'not_storable'
            WHEN lower(m.event_id) IN (SELECT event_id FROM raw_order_events) THEN 'id_stored'
            WHEN r.event_id IS NOT NULL THEN 'position_stored'
        END AS refusal
    FROM decoded m LEFT JOIN raw_order_events r USING (kafka_topic, kafka_partition, kafka_offset)
),
labelled AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY refusal, event_id ORDER BY kafka_topic, kafka_partition, kafka_offset) AS nth,
        coalesce(refusal, IF(nth = 1, 'new', 'seen_earlier')) AS cause
    FROM screened
)
SELECT
    kafka_topic,
    kafka_partition,
    CASE cause WHEN 'new' THEN 'inserted' WHEN 'not_storable' THEN 'invalid' ELSE 'duplicate_skipped' END AS outcome,
    cause,
    count(*) AS records
FROM labelled
GROUP BY ALL
