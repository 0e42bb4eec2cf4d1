SELECT status, count(*) AS events, sum(line_total)::DECIMAL(24, 2) AS amount
FROM decoded
WHERE event_id IS NOT NULL AND quantity > 0 AND unit_price >= 0 AND line_total >= 0
GROUP BY status
