SELECT
    order_id, min(order_date) AS order_date, min(customer_id) AS customer_id,
    count(*) AS line_count, count(*) FILTER (imputed) AS imputed_lines,
    sum(quantity)::BIGINT AS units, sum(amount) AS total_sales,
    count(DISTINCT order_date) = 1 AND count(DISTINCT customer_id) <= 1 AS is_consistent
FROM ({{ priced_lines }})
GROUP BY order_id
