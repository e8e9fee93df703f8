-- Part of other statements: every raw line with its type, price and amount, even if it lacks its keys.
WITH lines AS (SELECT * REPLACE ('' AS order_id, 0 AS order_date), order_id AS given_id FROM coffee_sales_raw)
SELECT given_id AS order_id, product_id, quantity, type_name, imputed, price, amount FROM ({{ pricing }})
