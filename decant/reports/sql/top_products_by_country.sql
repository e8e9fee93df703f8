WITH totals AS (
    SELECT
        coalesce(nullif(lower(trim(country, ' ')), ''), 'unknown') AS country,
        year(order_date)::INTEGER AS year, replace(product_id, '-', '') AS product,
        coalesce(sum(quantity), 0)::BIGINT AS units, coalesce(sum(amount), 0) AS total_sales
    FROM ({{ priced_lines }})
    WHERE product != ''
    GROUP BY 1, 2, 3
)
SELECT
    country, year, row_number() OVER (PARTITION BY country, year ORDER BY units DESC, product)::INTEGER AS rank,
    product, units, total_sales
FROM totals
QUALIFY rank <= 5
