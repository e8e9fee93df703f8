SELECT * REPLACE (if(isnan(unit_price), NULL, unit_price) AS unit_price, if(isnan(sales), NULL, sales) AS sales)
FROM (FROM coffee_sales_raw UNION ALL SELECT * EXCLUDE (line_id, sent_at) FROM coffee_sales_feed)
