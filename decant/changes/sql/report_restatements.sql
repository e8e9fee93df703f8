SELECT
    order_date, coffee_type,
    CASE
        WHEN before.transaction_count IS NULL THEN 'added'
        WHEN after.transaction_count IS NULL THEN 'removed'
        ELSE 'restated'
    END AS change_kind,
    coalesce(before.transaction_count, 0) AS old_count, coalesce(after.transaction_count, 0) AS new_count,
    before.total_sales AS old_sales, after.total_sales AS new_sales
FROM ({{ daily_sales_report }}) before
FULL JOIN ({{ daily_report_incremental }}) after USING (order_date, coffee_type)
WHERE old_count != new_count
    OR (old_sales IS NULL) != (new_sales IS NULL)
    OR (old_sales != new_sales AND abs(old_sales - new_sales) > 0.005)
