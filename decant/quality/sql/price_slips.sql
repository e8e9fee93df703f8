SELECT
    order_id, order_date, product_id, quantity, unit_price,
    median(unit_price) OVER (PARTITION BY replace(product_id, '-', '')) AS usual_price,
    (unit_price - usual_price) * quantity AS overstated_sales
FROM ({{ priced_lines }})
WHERE replace(product_id, '-', '') != '' AND isfinite(unit_price) AND unit_price > 0
QUALIFY unit_price >= 20 * usual_price
