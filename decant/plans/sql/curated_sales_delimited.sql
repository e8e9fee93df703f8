WITH cut AS (
    SELECT
        *,
        substr(product_id, 2, 1) = '-' AS hyphenated,
        if(hyphenated, split_part(product_id, '-', 2), substr(product_id, 2, 1)) AS roast_code,
        if(hyphenated, split_part(product_id, '-', 3), substr(product_id, 3)) AS size_code
    FROM ({{ priced_lines }})
)
SELECT
    order_id, order_date, customer_id, type_name AS coffee_type,
    {{ roast_name }} AS roast_type,
    {{ size_number }} AS size,
    price AS unit_price, amount AS sales
FROM cut
