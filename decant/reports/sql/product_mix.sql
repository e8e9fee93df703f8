SELECT
    coffee_type, size, count(*) AS line_count,
    coalesce(sum(sales) FILTER (roast_type = 'Light'), 0) AS light_sales,
    coalesce(sum(sales) FILTER (roast_type = 'Medium'), 0) AS medium_sales,
    coalesce(sum(sales) FILTER (roast_type = 'Dark'), 0) AS dark_sales,
    coalesce(sum(sales) FILTER (roast_type = 'Unknown'), 0) AS unknown_sales
FROM ({{ curated_sales_delimited }})
GROUP BY ALL
