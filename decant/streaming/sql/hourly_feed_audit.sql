SELECT
    date_trunc('hour', sent_at) AS hour_start,
    count(*) AS rows_read,
    count(*) - count(DISTINCT line_id) AS redelivered_rows,
    count(DISTINCT line_id) FILTER (NOT accepted) AS rejected_lines,
    count(DISTINCT line_id) FILTER (accepted) AS accepted_lines,
    count(DISTINCT line_id) FILTER (accepted AND order_date < sent_at::DATE) AS late_lines,
    count(DISTINCT line_id) FILTER (accepted AND (unit_price IS NULL OR isnan(unit_price))) AS unpriced_lines
FROM (SELECT *, order_id IS NOT NULL AND order_date IS NOT NULL AS accepted FROM coffee_sales_feed)
GROUP BY ALL
