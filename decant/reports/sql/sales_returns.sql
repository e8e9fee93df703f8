WITH sold AS (SELECT *, replace(product_id, '-', '') AS product FROM ({{ priced_lines }})),
purchases AS (SELECT DISTINCT customer_id, product, order_date AS purchase_date FROM sold WHERE quantity > 0)
SELECT
    order_id, order_date, sold.customer_id, product_id, quantity, amount AS sales,
    purchase_date, (order_date - purchase_date)::INTEGER AS days_held
FROM sold
ASOF LEFT JOIN purchases
    ON sold.customer_id = purchases.customer_id AND sold.product = purchases.product AND order_date >= purchase_date
WHERE quantity < 0
