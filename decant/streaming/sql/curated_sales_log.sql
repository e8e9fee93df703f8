WITH lines AS (SELECT DISTINCT ON (line_id) * FROM coffee_sales_feed)
SELECT line_id, sent_at, * EXCLUDE (line_id, sent_at) FROM ({{ curated_lines }})
