SELECT window_start, window_end, count(*) AS sale_count
FROM sales
GROUP BY ALL
