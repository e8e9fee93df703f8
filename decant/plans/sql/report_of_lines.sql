-- Part of other statements: the daily report over "lines".
SELECT
    order_date, type_name AS coffee_type,
    sum(amount) AS total_sales, count(*) AS transaction_count, avg(price) AS avg_price
FROM ({{ pricing }})
GROUP BY ALL
