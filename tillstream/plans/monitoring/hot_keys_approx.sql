-- The exact count of every value; the sketch reports only the frequent ones, and estimates their counts.
SELECT
    field_name,
    hot_value,
    count(*) AS rows_estimate,
    sum(count(*)) OVER (PARTITION BY field_name)::BIGINT AS field_rows
FROM (SELECT order_id, customer_id, product_id FROM decoded)
UNPIVOT (hot_value FOR field_name IN (order_id, customer_id, product_id))
GROUP BY field_name, hot_value
