WITH buyers AS (
    SELECT
        customer_id, max(order_date) AS last_order_date, count(DISTINCT order_id) AS order_count,
        round(coalesce(sum(amount), 0), 2) AS total_sales
    FROM ({{ priced_lines }})
    WHERE customer_id IS NOT NULL
    GROUP BY ALL
)
SELECT
    *,
    (1 + 5 * (rank() OVER (ORDER BY last_order_date) - 1) // count(*) OVER ())::INTEGER AS recency_score,
    (1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // count(*) OVER ())::INTEGER AS frequency_score,
    (1 + 5 * (rank() OVER (ORDER BY total_sales) - 1) // count(*) OVER ())::INTEGER AS money_score
FROM buyers
