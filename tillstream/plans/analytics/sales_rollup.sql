SELECT
    ['day_city', 'day', 'city', 'total'][grouping(sale_date, city) + 1] AS grain,
    sale_date,
    city,
    count(DISTINCT order_id) AS orders_count,
    coalesce(sum(quantity), 0)::BIGINT AS items_count,
    coalesce(sum(line_total), 0)::DECIMAL(24, 2) AS revenue
FROM (SELECT *, event_time::DATE AS sale_date FROM spark_order_events WHERE status = 'paid')
GROUP BY CUBE (sale_date, city)
