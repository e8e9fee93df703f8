WITH lines AS (
    SELECT DISTINCT ON (line_id) date_trunc('week', sent_at)::DATE AS week, sent_at::DATE - order_date AS days_late
    FROM coffee_sales_feed
    WHERE order_id IS NOT NULL AND order_date IS NOT NULL
)
SELECT
    week,
    count(*) AS line_count,
    count_if(days_late <= 0) / line_count AS within_0_days,
    count_if(days_late <= 1) / line_count AS within_1_days,
    count_if(days_late <= 7) / line_count AS within_7_days,
    count_if(days_late <= 30) / line_count AS within_30_days
FROM lines
GROUP BY week
