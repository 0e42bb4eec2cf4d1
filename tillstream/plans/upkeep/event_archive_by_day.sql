SELECT
    event_time::DATE AS event_date,
    count(*) AS row_count,
    count(*) FILTER (loaded_at::DATE > event_time::DATE) AS late_rows,
    count(*) FILTER (city IS NULL) AS null_cities,
    sum(line_total)::DECIMAL(24, 2) AS amount,
    min(event_time) AS first_time,
    max(event_time) AS last_time
FROM spark_order_events
GROUP BY ALL
