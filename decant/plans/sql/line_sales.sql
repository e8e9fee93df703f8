SELECT order_id, product_id, quantity, amount AS sales FROM ({{ all_lines_priced }})
