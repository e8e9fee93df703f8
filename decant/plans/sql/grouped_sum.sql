SELECT order_date, coffee_type, total_sales FROM ({{ daily_sales_report }})
