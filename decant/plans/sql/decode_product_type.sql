SELECT order_id, product_id, type_name AS coffee_type FROM ({{ all_lines_priced }})
