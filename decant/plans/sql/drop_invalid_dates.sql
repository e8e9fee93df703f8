SELECT sheet_id, row_no, rows.order_id, customer_id, product_id, quantity, unit_price, order_date::DATE AS order_date
FROM coffee_sheet_rows rows JOIN ({{ normalize_date }}) USING (sheet_id, row_no)
