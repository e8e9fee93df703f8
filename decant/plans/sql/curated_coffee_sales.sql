WITH lines AS (SELECT *, NULL AS line_id, NULL AS sent_at FROM coffee_sales_raw)
SELECT * EXCLUDE (line_id, sent_at) FROM ({{ curated_lines }})
