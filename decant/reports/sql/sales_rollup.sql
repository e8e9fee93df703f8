SELECT
    period, of_type AS coffee_type, sum(amount) AS total_sales, count(*) AS transaction_count, avg(price) AS avg_price
FROM
    ({{ priced_lines }}),
    unnest([
        strftime(order_date, '%Y-%m'),
        strftime(order_date, '%Y-Q') || quarter(order_date),
        strftime(order_date, '%Y'),
        'ALL'
    ]) periods(period),
    unnest([type_name, 'ALL']) types(of_type)
GROUP BY ALL
