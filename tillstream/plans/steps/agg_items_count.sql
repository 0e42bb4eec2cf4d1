SELECT window_start, window_end, sum(quantity)::BIGINT AS items_count
FROM sales
GROUP BY ALL
