-- Part of other statements: "lines", curated. They have a line_id and a sent_at, which are kept.
SELECT
    order_id, order_date, customer_id, type_name AS coffee_type,
    {{ roast_name }} AS roast_type,
    {{ size_number }} AS size,
    price AS unit_price, amount AS sales, line_id, sent_at
FROM (SELECT *, substr(product_id, 2, 1) AS roast_code, substr(product_id, 3) AS size_code FROM ({{ pricing }}))
