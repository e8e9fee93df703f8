WITH codes AS (
    SELECT
        product_id, count(*) AS line_count,
        count(*) FILTER (unit_price IS NULL OR isnan(unit_price)) AS unpriced_lines,
        translate(trim(product_id, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS tidied,
        '[RELAM][SMD] *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *' AS compact,
        '[RELAM]-[SMD]- *\+?([0-9]+\.?[0-9]*|\.[0-9]+)([eE]\+?[0-9]+)? *' AS hyphenated
    FROM coffee_sales_raw
    WHERE product_id IS NOT NULL
    GROUP BY product_id
)
SELECT
    product_id,
    CASE
        WHEN regexp_full_match(product_id, compact) THEN 'decodes'
        WHEN regexp_full_match(product_id, hyphenated) THEN 'hyphenated'
        WHEN regexp_full_match(tidied, compact) OR regexp_full_match(tidied, hyphenated) THEN 'case_or_space'
        ELSE 'broken'
    END AS verdict,
    line_count, unpriced_lines
FROM codes
