SELECT row_number() OVER (ORDER BY window_start DESC, window_end DESC)::INTEGER AS recency, *
FROM minute_sales_agg
QUALIFY recency <= 10
