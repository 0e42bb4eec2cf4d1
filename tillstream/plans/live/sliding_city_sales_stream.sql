SELECT
    opens AS window_start,
    opens + INTERVAL 5 MINUTE AS window_end,
    city,
    count(*) AS sale_count,
    sum(quantity)::BIGINT AS items_count,
    sum(line_total)::DECIMAL(18, 2) AS revenue
FROM (SELECT city, quantity, line_total, window_start - to_minutes(unnest(range(5))) AS opens FROM sales)
GROUP BY ALL
