SELECT *, count(*) AS copies FROM coffee_sales_raw GROUP BY ALL
