SELECT order_id, order_date, product_id, sales AS stated_sales, amount AS computed_sales, imputed AS price_imputed
FROM ({{ priced_lines }})
WHERE NOT isnan(sales - amount) AND abs(sales - amount) > 0.005
