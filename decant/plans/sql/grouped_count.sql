SELECT order_date, coffee_type, transaction_count FROM ({{ daily_sales_report }})
