-- Part of other statements: the lines of each order's latest version in the feed, once each.
SELECT DISTINCT ON (line_id) *
FROM coffee_sales_feed
WHERE order_id IS NOT NULL
QUALIFY sent_at = max(sent_at) OVER (PARTITION BY order_id)
