SELECT
    date_trunc('month', order_date)::DATE AS month, type_name AS coffee_type,
    count(*) AS line_count, count(*) FILTER (imputed) AS imputed_lines,
    coalesce(sum(amount), 0) AS total_sales, coalesce(sum(amount) FILTER (imputed), 0) AS imputed_sales,
    fallback AS fallback_price, avg(price) FILTER (NOT imputed) AS avg_given_price
FROM ({{ priced_lines }})
GROUP BY ALL
