WITH priced AS ({{ priced_lines }}),
history AS (
    SELECT product_id, order_date, median(price) AS last_price
    FROM priced
    WHERE NOT imputed AND price > 0 AND isfinite(price)
    GROUP BY ALL
),
filled AS (
    SELECT priced.*, if(imputed, coalesce(last_price, fallback), price) AS best_price, last_price
    FROM priced
    ASOF LEFT JOIN history ON priced.product_id = history.product_id AND priced.order_date >= history.order_date
)
SELECT
    order_id, order_date, product_id, best_price AS unit_price,
    CASE WHEN NOT imputed THEN 'given' WHEN last_price IS NOT NULL THEN 'history' ELSE 'fallback' END AS price_source,
    best_price * quantity AS sales
FROM filled
