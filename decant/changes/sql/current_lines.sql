-- Part of other statements: the raw lines of orders that the feed does not name, and the feed's latest.
FROM coffee_sales_raw ANTI JOIN coffee_sales_feed USING (order_id)
UNION ALL BY NAME
FROM ({{ latest_feed_lines }})
