SELECT order_id, order_date, customer_id, product_id, quantity, unit_price FROM coffee_sales_raw
