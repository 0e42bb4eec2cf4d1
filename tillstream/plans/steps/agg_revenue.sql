SELECT window_start, window_end, sum(line_total)::DECIMAL(18, 2) AS revenue
FROM sales
GROUP BY ALL
