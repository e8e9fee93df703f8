WITH items AS (
    SELECT DISTINCT order_id, replace(product_id, '-', '') AS product
    FROM coffee_sales_raw
    WHERE order_date IS NOT NULL AND order_id != '' AND product != ''
),
counted AS (SELECT *, count(*) OVER (PARTITION BY product) AS orders FROM items)
SELECT
    a.product AS product_a, b.product AS product_b, count(*) AS pair_orders, a.orders AS orders_a, b.orders AS orders_b,
    count(*) * (SELECT count(DISTINCT order_id) FROM items) / (a.orders * b.orders) AS lift
FROM counted a JOIN counted b ON a.order_id = b.order_id AND a.product < b.product
GROUP BY a.product, b.product, a.orders, b.orders
HAVING count(*) >= 2
