SELECT * FROM coffee_sales_raw WHERE order_id IS NOT NULL AND order_date IS NOT NULL
