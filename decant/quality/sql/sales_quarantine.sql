SELECT
    *,
    CASE
        WHEN order_date IS NOT NULL THEN 'no_order_id'
        WHEN order_id IS NOT NULL THEN 'no_order_date'
        ELSE 'no_id_and_no_date'
    END AS reason
FROM coffee_sales_raw
WHERE order_id IS NULL OR order_date IS NULL
