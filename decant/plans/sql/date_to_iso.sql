SELECT sheet_id, row_no, strftime(date_time, '%Y-%m-%d') AS order_date
FROM coffee_sheet_rows
WHERE date_time IS NOT NULL
