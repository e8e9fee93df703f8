-- Part of other statements: the rows of "lines" that count, with their type, price and amount.
SELECT
    *,
    CASE left(product_id, 1)
        WHEN 'R' THEN 'Regular' WHEN 'E' THEN 'Espresso' WHEN 'L' THEN 'Latte'
        WHEN 'A' THEN 'Americano' WHEN 'M' THEN 'Mocha' ELSE 'Unknown'
    END AS type_name,
    CASE left(product_id, 1) WHEN 'E' THEN 3 WHEN 'L' THEN 6 WHEN 'A' THEN 4.5 WHEN 'M' THEN 6.5 ELSE 5 END::DOUBLE
        AS fallback,
    unit_price IS NULL OR isnan(unit_price) AS imputed,
    if(imputed, fallback, unit_price) AS price,
    price * quantity AS amount
FROM lines
WHERE order_id IS NOT NULL AND order_date IS NOT NULL
