WITH sold AS (
    SELECT
        date_trunc('month', order_date)::DATE AS month, type_name AS coffee_type,
        coalesce(replace(product_id, '-', ''), '') AS product, sum(quantity) AS units, sum(amount) AS sales
    FROM ({{ priced_lines }})
    WHERE isfinite(amount)
    GROUP BY ALL
),
month_before AS (
    SELECT (month + INTERVAL 1 MONTH)::DATE AS month, coffee_type, product, units AS old_units, sales AS old_sales
    FROM sold
),
compared AS (
    SELECT *, coalesce(units > 0 AND old_units > 0, false) AS in_both
    FROM sold FULL JOIN month_before USING (month, coffee_type, product)
)
SELECT
    month, coffee_type,
    coalesce(sum(old_sales), 0) AS previous_sales,
    sum(if(in_both, (units - old_units) * (old_sales / old_units), 0)) AS volume_effect,
    sum(if(in_both, (sales / units - old_sales / old_units) * units, 0)) AS price_effect,
    sum(if(in_both, 0, coalesce(sales, 0) - coalesce(old_sales, 0))) AS range_effect,
    sum(sales) AS total_sales
FROM compared
GROUP BY ALL
HAVING total_sales IS NOT NULL
