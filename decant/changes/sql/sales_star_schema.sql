WITH final AS (WITH lines AS ({{ current_lines }}) {{ pricing }}),
loads AS (
    SELECT 1 AS load_no, customer_id, product_id FROM ({{ priced_lines }})
    UNION ALL
    SELECT 2, customer_id, product_id FROM final
),
buyers AS (
    SELECT customer_id, row_number() OVER (ORDER BY min(load_no), customer_id) AS buyer_key
    FROM loads WHERE customer_id IS NOT NULL GROUP BY customer_id
),
products AS (
    SELECT product_id, row_number() OVER (ORDER BY min(load_no), product_id) AS product_key
    FROM loads WHERE product_id IS NOT NULL GROUP BY product_id
)
SELECT
    order_id, order_date, coalesce(buyer_key, 0) AS buyer_key, customer_id,
    coalesce(product_key, 0) AS product_key, product_id, type_name AS coffee_type,
    {{ roast_name }} AS roast_type,
    {{ size_number }} AS size,
    price AS unit_price, amount AS sales
FROM (SELECT *, substr(product_id, 2, 1) AS roast_code, substr(product_id, 3) AS size_code FROM final)
LEFT JOIN buyers USING (customer_id)
LEFT JOIN products USING (product_id)
