WITH loaded AS (
    SELECT coalesce(strftime(order_date, '%Y-%m'), 'undated') AS month, count(*) AS raw_lines
    FROM coffee_sales_raw
    GROUP BY ALL
),
kept AS (
    SELECT strftime(order_date, '%Y-%m') AS month, count(*) AS line_count, sum(amount) AS total
    FROM ({{ priced_lines }})
    GROUP BY ALL
)
SELECT
    month, raw_lines, raw_lines - coalesce(line_count, 0) AS dropped_lines,
    coalesce(line_count, 0) AS curated_lines, curated_lines AS reported_lines,
    coalesce(total, 0) AS curated_sales, curated_sales AS reported_sales
FROM loaded LEFT JOIN kept USING (month)
