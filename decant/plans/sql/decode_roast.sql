SELECT order_id, product_id, {{ roast_name }} AS roast_type FROM ({{ code_segments }})
