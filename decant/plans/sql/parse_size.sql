SELECT order_id, product_id, {{ size_number }} AS size FROM ({{ code_segments }})
