SELECT
    order_id, product_id,
    left(product_id, 1) AS type_code, substr(product_id, 2, 1) AS roast_code, substr(product_id, 3) AS size_code
FROM coffee_sales_raw
