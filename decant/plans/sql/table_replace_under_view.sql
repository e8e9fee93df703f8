SELECT 'before' AS stage, * FROM ({{ daily_sales_report }})
UNION ALL
SELECT 'after', * FROM (WITH lines AS ({{ raw_append }}) {{ report_of_lines }})
