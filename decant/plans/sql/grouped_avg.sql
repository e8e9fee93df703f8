SELECT order_date, coffee_type, avg_price FROM ({{ daily_sales_report }})
