WITH report AS ({{ daily_sales_report }}),
days AS (
    SELECT unnest(generate_series(month, last_day(month), INTERVAL 1 DAY))::DATE AS order_date
    FROM (SELECT DISTINCT date_trunc('month', order_date)::DATE AS month FROM report)
),
calendar AS (SELECT order_date, unnest((SELECT list(DISTINCT coffee_type) FROM report)) AS coffee_type FROM days)
SELECT
    calendar.order_date, calendar.coffee_type,
    coalesce(max(transaction_count) FILTER (report.order_date = calendar.order_date), 0) AS transaction_count,
    coalesce(sum(report.total_sales) FILTER (report.order_date = calendar.order_date), 0) AS total_sales,
    coalesce(sum(report.total_sales) FILTER (report.order_date > calendar.order_date - 7), 0) AS sales_7d,
    coalesce(sum(report.total_sales) FILTER (report.order_date >= date_trunc('month', calendar.order_date)), 0)
        AS month_to_date
FROM calendar
LEFT JOIN report
    ON report.coffee_type = calendar.coffee_type
    AND report.order_date BETWEEN calendar.order_date - 31 AND calendar.order_date
GROUP BY ALL
