WITH days AS (
    SELECT order_date, coffee_type, round(coalesce(total_sales, 0), 2) AS total FROM ({{ daily_sales_report }})
),
compared AS (
    SELECT
        day.order_date, day.coffee_type, day.total AS total_sales,
        median(earlier.total) AS usual_sales, count(*)::INTEGER AS days_compared
    FROM days day
    JOIN days earlier
        ON earlier.coffee_type = day.coffee_type
        AND day.order_date - earlier.order_date IN (7, 14, 21, 28, 35, 42, 49, 56)
    GROUP BY ALL
)
SELECT *, if(total_sales > 2 * usual_sales, 'high', 'low') AS direction
FROM compared
WHERE days_compared >= 4 AND usual_sales > 0 AND total_sales NOT BETWEEN usual_sales / 2 AND 2 * usual_sales
