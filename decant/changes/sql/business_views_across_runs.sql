WITH reports AS (
    SELECT 'loaded' AS stage, * FROM ({{ daily_sales_report }})
    UNION ALL
    SELECT unnest(['merged', 'rebuilt']), * FROM ({{ daily_report_incremental }})
),
clients AS (
    SELECT 'loaded' AS stage, * FROM ({{ curated_bank_customers }})
    UNION ALL BY NAME
    SELECT unnest(['merged', 'rebuilt']) AS stage, * FROM ({{ bank_customer_upsert }})
)
SELECT
    stage, 'daily_sales_report' AS view_name, order_date, coffee_type AS label,
    transaction_count AS row_count, total_sales AS total
FROM reports
UNION ALL
SELECT stage, 'customer_churn_risk', NULL, {{ risk_level }} AS level, count(*), sum(total_trans_ct)::DOUBLE
FROM clients
GROUP BY stage, level
