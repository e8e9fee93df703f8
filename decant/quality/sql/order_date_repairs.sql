WITH orders AS (
    SELECT order_id, count(DISTINCT order_date) AS dates, min(order_date) AS only_date
    FROM coffee_sales_raw
    GROUP BY order_id
)
SELECT
    lines.* REPLACE (if(dates = 1, only_date, NULL) AS order_date),
    CASE dates WHEN 0 THEN 'no_dated_line' WHEN 1 THEN 'repaired' ELSE 'dates_differ' END AS outcome
FROM coffee_sales_raw lines
JOIN orders USING (order_id)
WHERE order_id != '' AND lines.order_date IS NULL
