WITH details AS (
    SELECT
        customer_id,
        nullif(trim(customer_name, ' '), '') AS customer_name,
        CASE WHEN contains(email, '@')
            THEN translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
        END AS email,
        nullif(lower(trim(country, ' ')), '') AS country
    FROM coffee_sales_raw
    WHERE customer_id != ''
),
ranked AS (
    SELECT
        customer_id, field, value,
        row_number() OVER (PARTITION BY customer_id, field ORDER BY count(value) DESC, length(value), value) AS place
    FROM details UNPIVOT INCLUDE NULLS (value FOR field IN (customer_name, email, country))
    GROUP BY customer_id, field, value
)
SELECT
    customer_id,
    min(value) FILTER (field = 'customer_name' AND place = 1) AS customer_name,
    min(value) FILTER (field = 'email' AND place = 1) AS email,
    min(value) FILTER (field = 'country' AND place = 1) AS country,
    count(value) FILTER (field = 'customer_name') AS customer_name_variants,
    count(value) FILTER (field = 'email') AS email_variants,
    count(value) FILTER (field = 'country') AS country_variants
FROM ranked
GROUP BY customer_id
