SELECT order_id, product_id, price AS unit_price, imputed AS price_imputed FROM ({{ all_lines_priced }})
