SELECT * FROM coffee_sales_raw
