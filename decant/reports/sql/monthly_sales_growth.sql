WITH totals AS (
    SELECT date_trunc('month', order_date)::DATE AS month, type_name AS coffee_type, coalesce(sum(amount), 0) AS total
    FROM ({{ priced_lines }})
    GROUP BY ALL
),
compared AS (
    SELECT
        *,
        (SELECT sum(total) FROM totals WHERE month = this.month) AS all_types,
        (SELECT total FROM totals WHERE coffee_type = this.coffee_type AND month = this.month - INTERVAL 1 MONTH)
            AS month_before,
        (SELECT total FROM totals WHERE coffee_type = this.coffee_type AND month = this.month - INTERVAL 1 YEAR)
            AS year_before
    FROM totals this
)
SELECT
    month, coffee_type, total AS total_sales,
    if(round(all_types, 2) != 0, total / all_types, NULL) AS share_of_month,
    if(round(month_before, 2) != 0, total / month_before, NULL) AS month_ratio,
    if(round(year_before, 2) != 0, total / year_before, NULL) AS year_ratio
FROM compared
