SELECT
    sheet_id, row_no,
    CASE WHEN date_serial >= -81182 AND date_serial < 132321
        THEN DATE '1899-12-30' + floor(date_serial)::INTEGER
    END AS order_date
FROM coffee_sheet_rows
WHERE date_serial IS NOT NULL
